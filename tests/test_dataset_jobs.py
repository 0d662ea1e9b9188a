"""Tests for the training set jobs: output files, restarts and incremental refreshes."""

import hashlib
from itertools import count
from pathlib import Path

import pytest

from kithlink import cli
from kithlink.operators.graph import numbered_graph
from kithlink.operators.sampling import LINK_COLUMNS, Sampling, link_dataset
from kithlink.plans import publishing, updates
from kithlink.queries.inputs import Inputs
from kithlink.schema import LINKS
from kithlink.sources.run_logs import read_run_log
from kithlink.sources.store import Store
from tests.awkward import HUBS, SPARSE_IDS
from tests.support import rows
from tests.test_sampling import TINY_NODES

TINY_NET = """*vertices 6
1 0 0.0 0.0 ellipse
2 1 0.0 0.0 ellipse
3 2 0.0 0.0 ellipse
4 3 0.0 0.0 ellipse
5 4 0.0 0.0 ellipse
6 5 0.0 0.0 ellipse
*edges
1 2 1.0
1 3 1.0
2 3 1.0
3 4 1.0
4 5 1.0
2 1 1.0
"""


def get_csv_mtimes(output_dir):
    return {
        path: path.stat().st_mtime_ns for path in Path(output_dir).glob("links/*/*.csv")
    }


def read_with_plain_spark(spark, output_dir):
    """Read the training sets with Spark's CSV reader, as a consumer without this library would."""
    links_df = spark.read.csv(f"{output_dir}/links", LINKS, header=True)
    return rows(links_df.select(*LINK_COLUMNS).fillna(""))


def test_build_dataset_writes_csv_folder_for_single_network(spark, tmp_path, output):
    (tmp_path / "Tiny Hall.net").write_text(TINY_NET)
    nodelist_lines = ["header", *("\t".join(map(str, node)) for node in TINY_NODES)]
    (tmp_path / "Tiny Hall.nodelist").write_text("\n".join(nodelist_lines))
    command = [
        "build-dataset",
        "--data_source",
        f"{tmp_path}/Tiny Hall",
        "--data_output",
        output,
    ]
    cli.main([*command, "--fraction", "0.8"])

    parts = [
        path.read_text().splitlines()
        for path in Path(output, "Tiny Hall").glob("*.csv")
    ]
    assert {part[0] for part in parts} == {",".join(LINK_COLUMNS[1:])}
    lines = [line for part in parts for line in part[1:]]
    assert len(lines) == 8 and "1,2,1,1,0,100,300,10,12,1,0,true" in lines
    with pytest.raises(FileExistsError):
        cli.main(command)


def test_published_folders_match_returned_manifest(spark, awkward_dir, output):
    corpus = Inputs(spark, awkward_dir).corpus()
    clock = iter([1.0, 1.25]).__next__
    manifest = publishing.publish_network_folders(
        corpus, output, Sampling(0.1), clock
    ).collect()
    assert {row.network for row in manifest} == {HUBS, "", "emptied", "complete"}
    for row in manifest:
        stem = row.network or hashlib.sha256(b"").hexdigest()
        assert row[1:3] == (f"data/{stem}/{stem}.net", f"data/{stem}/{stem}.nodelist")
        assert row[4:6] == tuple(Path(output, path).stat().st_size for path in row[1:3])
        n_edges = (
            Path(output, row.net_path).read_text().partition("*edges\n")[2].count("\n")
        )
        assert (
            row.n_true
            == row.n_false
            == (0 if row.network == "complete" else n_edges // 10)
        )
        assert row.links_path == (f"output/{stem}" if row.n_true else None)
        if row.links_path:
            links_df = spark.read.csv(f"{output}/{row.links_path}", header=True)
            assert (
                links_df.columns == LINK_COLUMNS[1:]
                and links_df.count() == 2 * row.n_true
            )
    assert {
        row.time_ms for row in read_run_log(spark, f"{output}/results.csv").collect()
    } == {250}
    with pytest.raises(FileExistsError):
        cli.main(
            [
                "publish",
                "--corpus",
                f"{awkward_dir}/mat_files.parquet",
                "--output",
                output,
            ]
        )


def test_refresh_is_incremental_and_idempotent(spark, awkward_dir, tmp_path, output):
    inputs = Inputs(spark, awkward_dir)
    config = Sampling(0.1)
    graph = inputs.numbered_graph()
    changes_df = inputs.table("edge_changes")
    updates.refresh_link_datasets(graph, changes_df.limit(0), output, config)
    initial_mtimes = get_csv_mtimes(output)
    summary = rows(updates.refresh_link_datasets(graph, changes_df, output, config))
    refreshed_mtimes = get_csv_mtimes(output)
    unchanged = {
        path.parent.name
        for path, _ in initial_mtimes.items() & refreshed_mtimes.items()
    }
    assert (
        f"network={SPARSE_IDS}" in unchanged
        and "network=Hubs, A+M%3D100%2525" not in unchanged
    )
    assert {row[0]: row[3] for row in summary}.items() >= {
        (SPARSE_IDS, False),
        (HUBS, True),
    }

    assert (
        rows(updates.refresh_link_datasets(graph, changes_df, output, config))
        == summary
    )
    assert get_csv_mtimes(output) == refreshed_mtimes

    merged_df = updates.merge_edge_changes(
        graph.edges, changes_df, str(tmp_path / "edges"), n_batches=1
    )
    attributes_df = graph.nodes.selectExpr(
        "network", "node_id", f"array({', '.join(graph.nodes.columns[2:9])}) as attrs"
    )
    recomputed_df = link_dataset(numbered_graph(merged_df, attributes_df), config)
    assert read_with_plain_spark(spark, output) == rows(recomputed_df)


def test_batch_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, output
):
    inputs = Inputs(spark, awkward_dir)
    changes_df = inputs.table("edge_changes")
    store = Store(spark, output)
    updates.init_edge_table(store, inputs.edges())
    for batch_filter in (
        "op <=> 'remove'",
        "not op <=> 'remove'",
        "not op <=> 'remove'",
    ):
        updates.merge_batch(store, changes_df.filter(batch_filter))
    single_batch_df = updates.merge_edge_changes(
        inputs.edges(), changes_df, str(tmp_path / "one"), n_batches=1
    )
    assert rows(updates.read_stored_edges(store)) == rows(single_batch_df)

    quarantined = store.read(updates.INVALID_CHANGES).collect()
    assert len(quarantined) == len({row.change_id for row in quarantined})
    assert {row.problem for row in quarantined} == {
        "unknown_op",
        "missing_end",
        "self_pair",
    }
