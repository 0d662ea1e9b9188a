"""Impute missing years by propagating known years through the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import null_to_unknown
from kithlink.operators.adjacency import Adjacency, MessageFn
from kithlink.operators.attributes import mean_year
from kithlink.operators.graph import Graph, edge_endpoints, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY
from kithlink.staging import IterationStager, iteration, stage


def propagate_year(graph: Graph, tolerance: float = 0.01) -> DataFrame:
    """Impute each unknown year as the mean over the node's neighbours, holding known years fixed.

    This is a linear system in each network's graph Laplacian. All networks are solved together by
    the single-reduction conjugate gradient method (Chronopoulos and Gear 1989). Unlike iterative
    averaging, it converges quickly on long chains and when few years are known. Nodes with no path
    to a known year get the network mean. ``graph.nodes`` is scanned several times.
    """
    means = Lookup(mean_year(graph.nodes).fillna(0.0), ["network"])
    known_nodes = means.attach(graph.nodes.filter("year != 0"))
    known_offsets = known_nodes.selectExpr(*NODE_KEY, "year - mean_year as lead")
    edges = stage(
        Lookup(known_offsets, NODE_KEY)
        .attach_ends(drop_self_loops(graph.edges), "left")
        .filter("src_lead is null or dst_lead is null")
    )
    unknown_nodes = graph.nodes.filter(null_to_unknown("year") == 0).select(*NODE_KEY)
    equations = (
        edge_endpoints(edges, F.coalesce("src_lead", "dst_lead").alias("lead"))
        .groupBy(*NODE_KEY)
        .agg(
            F.count("*").alias("n_friends"),
            F.count_if(F.isnull("lead")).alias("degree"),
            (F.count("lead") > 0).alias("is_reached"),
            F.coalesce(F.sum("lead"), F.lit(0.0)).alias("residual"),
        )
        .join(unknown_nodes, NODE_KEY, "semi")
    )
    unknown_adjacency = Adjacency(edges.filter("src_lead is null and dst_lead is null"))
    with unknown_adjacency.messaging() as send, iteration(edges.sparkSession) as loop:
        solution = _solve_linear_system(equations, send, loop, tolerance)
    return means.attach(unknown_nodes.join(solution, NODE_KEY, "left")).selectExpr(
        *NODE_KEY,
        "mean_year + coalesce(lead, 0.0d) as year_estimate",
        "coalesce(is_reached, false) as from_friends",
    )


def _solve_linear_system(
    equations: DataFrame, send: MessageFn, loop: IterationStager, tolerance: float
) -> DataFrame:
    """Return each node's offset from the mean year (``lead``) and reachability from known years."""
    zero_cols = ("lead", "direction", "direction_image", "last_norm", "last_stride")
    state = stage(equations.withColumns({name: F.lit(0.0) for name in zero_cols}))
    output_cols = [*NODE_KEY, "lead", "is_reached"]
    for depth in loop:
        state = stage(_apply_laplacian(state, send))
        # Once every reachable node is within ``depth`` hops of a known year, the error is at most
        # depth * sqrt(norm * volume): the depth bounds both a node's effective resistance and the
        # smallest eigenvalue.
        error_bound = depth * F.sqrt(F.col("norm") * F.col("volume"))
        network_stats = state.groupBy("network").agg(
            F.expr("sum(residual * residual / n_friends) as norm"),
            F.expr("sum(image * residual / n_friends) as curvature"),
            F.expr("sum(n_friends) as volume"),
            F.expr("bool_or(is_news) as is_spreading"),
        )
        is_active = F.col("is_spreading") | (error_bound > tolerance)
        networks = Lookup(
            network_stats.withColumn("is_open", is_active),
            ["network"],
            n_open=F.count_if("is_open"),
        )
        state = networks.attach(state, stored=True)
        if not networks.measures["n_open"]:
            break
        if networks.measures["n_open"] < networks.n_rows:
            loop.set_aside(state.filter("not is_open").select(output_cols))
        state = _descend(state.filter("is_open"))
    return loop.set_aside(state.select(output_cols))


def _apply_laplacian(state: DataFrame, send: MessageFn) -> DataFrame:
    """Add ``image``, the Laplacian of the preconditioned residual, and propagate reachability."""
    messages = state.selectExpr(
        *NODE_KEY, "degree", "residual / n_friends as pull", "is_reached"
    )
    aggregated_messages = (
        send(messages)
        .filter("not is_own")
        .groupBy(*NODE_KEY)
        .agg(F.sum("pull").alias("pull"), F.bool_or("is_reached").alias("is_near"))
    )
    is_newly_reached = F.expr("not is_reached and coalesce(is_near, false)")
    updates = {
        "image": F.expr("residual - coalesce(pull, 0.0d)"),
        "is_news": is_newly_reached,
        "is_reached": F.col("is_reached") | is_newly_reached,
    }
    return (
        state.join(aggregated_messages, NODE_KEY, "left")
        .withColumns(updates)
        .drop("pull", "is_near")
    )


def _descend(state: DataFrame) -> DataFrame:
    """Take one conjugate gradient step. Networks that are solved exactly keep their solution."""
    return (
        state.selectExpr("*", "coalesce(try_divide(norm, last_norm), 0.0d) as momentum")
        .selectExpr(
            "*",
            """coalesce(try_divide(
                norm, curvature - coalesce(try_divide(momentum * norm, last_stride), 0.0d)
            ), 0.0d) as stride""",
            "residual / n_friends + momentum * direction as next_direction",
            "image + momentum * direction_image as next_image",
        )
        .selectExpr(
            *NODE_KEY,
            "n_friends",
            "degree",
            "is_reached",
            "residual - stride * next_image as residual",
            "lead + stride * next_direction as lead",
            "next_direction as direction",
            "next_image as direction_image",
            "norm as last_norm",
            "stride as last_stride",
        )
    )
