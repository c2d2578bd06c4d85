"""Directed multigraphs from adjacency lines: parsing, validation, statistics, layout.

A record ``node nbr nbr ...`` lists a node and its out-links.  Every token must be a
decimal id (1-19 digits, below 2^63); other non-blank lines are quarantined whole,
and blank lines are ignored.  Repeated links, self-loops and links to ids without a
record are kept: they all count in the out-degree.

Nodes (one row per record) and links (one row per link) are separate DataFrames,
so nothing ever collects a node's in-links; hubs with huge in-degree only appear
as aggregation keys, which are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.ids import node_id
from lexigraph.functions.tokens import tokens


class DuplicateNodeError(ValueError):
    """Raised when a node id has more than one record."""


def parse_records(lines: DataFrame) -> DataFrame:
    """(line_id, line, ids ARRAY<BIGINT>, valid BOOLEAN) for every non-blank line."""
    toks = lines.select("line_id", "line", tokens("line").alias("_t")).where(F.size("_t") > 0)
    parsed = toks.select("line_id", "line", F.transform("_t", lambda t: node_id(t)).alias("ids"))
    return parsed.select("line_id", "line", "ids", F.forall("ids", lambda v: v.isNotNull()).alias("valid"))


def accepted(parsed: DataFrame) -> DataFrame:
    """(id, links ARRAY<BIGINT>) from :func:`parse_records` output: the valid records."""
    return parsed.where("valid").select(
        F.element_at("ids", 1).alias("id"),
        F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))).alias("links"),
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """(line_id, line) from :func:`parse_records` output: lines with a non-id token."""
    return parsed.where(~F.col("valid")).select("line_id", "line")


def records(lines: DataFrame) -> DataFrame:
    """(id, links ARRAY<BIGINT>): the valid node records, links in line order."""
    return accepted(parse_records(lines))


def rejects(lines: DataFrame) -> DataFrame:
    """(line_id, line): non-blank lines with a token that is not a decimal node id."""
    return rejected(parse_records(lines))


def vertices(recs: DataFrame) -> DataFrame:
    """(id, out_degree): one row per record, dangling nodes (degree 0) included."""
    return recs.select("id", F.size("links").cast("bigint").alias("out_degree"))


def edges(recs: DataFrame) -> DataFrame:
    """(src, pos, dst): one row per link, pos counting from 1 in record order."""
    return recs.select(F.col("id").alias("src"), F.posexplode("links").alias("_p", "dst")).select(
        "src", (F.col("_p") + 1).cast("int").alias("pos"), "dst"
    )


def assert_unique_nodes(verts: DataFrame) -> None:
    """Fail when a node id has two records (a distributed check; only a sample returns)."""
    dup = verts.groupBy("id").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateNodeError(f"node ids with more than one record: {[r['id'] for r in dup]}")


def graph_stats(verts: DataFrame) -> DataFrame:
    """One row: nodes, edges (all links) and nodes_with_out_edges."""
    return verts.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
        F.count_if(F.col("out_degree") > 0).alias("nodes_with_out_edges"),
    )


def missing_nodes(links: DataFrame, verts: DataFrame) -> DataFrame:
    """(id, links): link targets with no record, with their link counts (repeats included).

    Links are counted per target first (map-side combined), so only one row per
    distinct target reaches the anti-join.
    """
    per_target = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    return per_target.join(verts.select("id"), "id", "left_anti")


def partition_records(recs: DataFrame, parts: int = 16, by: str = "hash") -> DataFrame:
    """Records redistributed into ``parts`` partitions by node id, each sorted by id.

    ``by="hash"`` hashes the id; ``by="range"`` gives each part a consecutive id range.
    """
    if by == "hash":
        laid = recs.repartition(parts, "id")
    elif by == "range":
        laid = recs.repartitionByRange(parts, "id")
    else:
        raise ValueError(f"unknown partitioning {by!r}: use 'hash' or 'range'")
    return laid.sortWithinPartitions("id")


def write_partitioned_graph(recs: DataFrame, path: str, parts: int = 16, by: str = "hash") -> None:
    """Write whole node records as ``parts`` Parquet part files, each sorted by node id."""
    partition_records(recs, parts, by).write.mode("errorifexists").parquet(path)


def dump_lines(recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(id, line): ``{id [r1, r2, ...] [n1, n2, ...]}`` for every node record.

    ``vectors`` is (id, ranks ARRAY<DOUBLE>) with one entry per (run, source) of the
    request batch; neighbours are listed whole, in record order.
    """
    fmt_ranks = F.array_join(F.transform("ranks", lambda r: F.format_string("%.5f", r)), ", ")
    fmt_links = F.array_join(F.transform("links", lambda v: v.cast("string")), ", ")
    return recs.join(vectors, "id").select(
        "id",
        F.format_string("{%d [%s] [%s]}", F.col("id"), fmt_ranks, fmt_links).alias("line"),
    )
