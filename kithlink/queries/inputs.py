"""Input tables and derived views shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kithlink.operators import graph
from kithlink.operators.adjacency import Adjacency
from kithlink.operators.attributes import expand_attributes
from kithlink.operators.graph import Graph
from kithlink.sources.corpus import read_corpus
from kithlink.sources.run_logs import TimingLogs
from kithlink.sources.tables import read_table, stream_table, table_path
from kithlink.staging import stage


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def corpus(self) -> DataFrame:
        return read_corpus(self.spark, table_path(self.data_dir, "mat_files"))

    def graph_lines(self) -> tuple[DataFrame, DataFrame]:
        return self.table("pajek_lines"), self.table("nodelist_lines")

    def timing_logs(self) -> TimingLogs:
        return TimingLogs.from_texts(self.table("timing_files"))

    def cells(self) -> DataFrame:
        """Return matrix entries as directed pairs, including duplicates."""
        return graph.matrix_cells(self.table("matrix_entries"))

    def edges(self) -> DataFrame:
        """Return distinct unweighted edges, including self-loops."""
        return graph.simplify_edges(self.cells().drop("weight"))

    def nodes(self) -> DataFrame:
        """Return all nodes with their attributes, which are null where missing."""
        return graph.graph_nodes(self.cells(), self.table("attribute_rows"))

    def described_nodes(self) -> DataFrame:
        """Return only nodes with attributes, avoiding a scan of the matrix entries."""
        return expand_attributes(self.table("attribute_rows"))

    def graph(self) -> Graph:
        """Return the graph without staging, for queries that read it once."""
        return Graph(self.nodes(), self.edges())

    def described_graph(self) -> Graph:
        return Graph(self.described_nodes(), self.edges())

    def staged_graph(self) -> Graph:
        """Return the graph with staged nodes, for queries that read them multiple times."""
        return Graph(stage(self.nodes()), self.edges())

    def numbered_graph(self) -> Graph:
        return graph.numbered_graph(self.edges(), self.table("attribute_rows"))

    def adjacency(self) -> Adjacency:
        return Adjacency(self.edges())

    def adjacency_of_everyone(self) -> Adjacency:
        """Return the adjacency, including isolated nodes with no matrix entries."""
        return Adjacency(self.edges(), self.table("attribute_rows"))
