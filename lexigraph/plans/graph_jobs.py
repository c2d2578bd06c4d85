"""Graph and personalized PageRank jobs over ``adjacency_lines`` and ``ppr_runs``.

The parsed node records are saved once per run as Parquet; every later step
(vertices, links, the prepared PageRank graph, reports) reads that table.  The
PageRank job saves the rank state after every iteration under
``ranks/iteration=NNNN/run_id=R`` and reports read those snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import graph, pagerank, regions, suggestions
from lexigraph.session import materialize, new_run_dir
from lexigraph.sources import text_files
from lexigraph.sources.tables import adjacency_lines, ppr_runs

# Parts of the partitioned graph layout.
GRAPH_PARTS = 16

# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_ADJ_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"

PARSED_ADJACENCY_SQL = rf"""
SELECT line_id, line, tk,
       list_bool_and(list_transform(tk, lambda t: regexp_full_match(t, '[0-9]{{1,19}}')
                                                  AND TRY_CAST(t AS BIGINT) IS NOT NULL)) AS valid
FROM (SELECT line_id, line, {_ADJ_TOKENS_SQL} AS tk FROM adjacency_lines)
WHERE len(tk) > 0
"""

GRAPH_VERTICES_SQL = rf"""
SELECT tk[1]::BIGINT AS id, (len(tk) - 1)::BIGINT AS out_degree FROM ({PARSED_ADJACENCY_SQL}) WHERE valid
"""

GRAPH_FROM_ADJACENCY_SQL = rf"""
SELECT src, pos::INT AS pos, dst::BIGINT AS dst FROM (
  SELECT tk[1]::BIGINT AS src, unnest(tk[2:]) AS dst, unnest(range(1, len(tk))) AS pos
  FROM ({PARSED_ADJACENCY_SQL}) WHERE valid
)
"""

ADJACENCY_REJECTS_SQL = rf"""
SELECT line_id, line FROM ({PARSED_ADJACENCY_SQL}) WHERE NOT valid
"""

GRAPH_STATS_SQL = rf"""
SELECT count(*)::BIGINT AS nodes, coalesce(sum(out_degree), 0)::BIGINT AS edges,
       count(*) FILTER (WHERE out_degree > 0)::BIGINT AS nodes_with_out_edges
FROM ({GRAPH_VERTICES_SQL})
"""

GRAPH_MISSING_NODES_SQL = rf"""
SELECT dst AS id, count(*)::BIGINT AS links FROM ({GRAPH_FROM_ADJACENCY_SQL})
WHERE dst NOT IN (SELECT id FROM ({GRAPH_VERTICES_SQL}))
GROUP BY dst
"""

GRAPH_PARTITION_SQL = GRAPH_FROM_ADJACENCY_SQL

_RUN_ITEMS_SQL = r"""
SELECT run_id, item, CASE WHEN regexp_full_match(item, '-?[0-9]+') THEN TRY_CAST(item AS BIGINT) END AS src
FROM (SELECT run_id, trim(x, ' ') AS item FROM (SELECT run_id, unnest(string_split(sources, ',')) AS x FROM ppr_runs))
WHERE item <> ''
"""

PPR_RUN_CHECK_SQL = rf"""
WITH v AS ({GRAPH_VERTICES_SQL}), it AS ({_RUN_ITEMS_SQL}),
a AS (SELECT run_id, count(DISTINCT src) AS n, count(*) FILTER (WHERE src IS NULL) AS bad,
             count(*) FILTER (WHERE src IS NOT NULL AND src NOT IN (SELECT id FROM v)) AS unk
      FROM it GROUP BY run_id)
SELECT r.run_id, coalesce(a.n, 0)::INT AS n_sources,
       coalesce(a.n, 0) > 0 AND coalesce(a.bad, 0) = 0 AND coalesce(a.unk, 0) = 0 AS accepted
FROM ppr_runs r LEFT JOIN a USING (run_id)
"""

# Iterations the unrolled DuckDB statements cover.
ORACLE_ITERATIONS = 24


def _ppr_ctes(max_iterations: int, cap: int | None = None) -> str:
    """Unrolled CTEs r0 .. rN of the rank state; ``cap`` limits every run's iterations."""
    iters = "a.iterations" if cap is None else f"least(a.iterations, {cap})"
    parts = [
        f"v AS MATERIALIZED ({GRAPH_VERTICES_SQL})",
        f"e AS MATERIALIZED ({GRAPH_FROM_ADJACENCY_SQL})",
        "l AS MATERIALIZED (SELECT e.src, e.dst, 1.0 / v.out_degree AS w FROM e JOIN v ON v.id = e.src "
        "WHERE e.dst IN (SELECT id FROM v))",
        "outside AS MATERIALIZED (SELECT src, dst FROM e WHERE dst NOT IN (SELECT id FROM v))",
        f"chk AS MATERIALIZED ({PPR_RUN_CHECK_SQL})",
        f"acc AS MATERIALIZED (SELECT DISTINCT i.run_id, i.src AS source, {iters.replace('a.', 'r.')} AS iterations, r.top_k "
        f"FROM ({_RUN_ITEMS_SQL}) i JOIN chk c ON c.run_id = i.run_id AND c.accepted JOIN ppr_runs r ON r.run_id = i.run_id)",
        "r0 AS MATERIALIZED (SELECT run_id, source, source AS id, 1.0::DOUBLE AS rank FROM acc)",
    ]
    for i in range(1, max_iterations + 1):
        parts.append(
            f"m{i} AS MATERIALIZED (SELECT r.run_id, r.source, l.dst AS id, sum(r.rank * l.w) AS m "
            f"FROM r{i - 1} r JOIN l ON l.src = r.id JOIN acc a ON a.run_id = r.run_id AND a.source = r.source "
            f"WHERE a.iterations >= {i} GROUP BY r.run_id, r.source, l.dst)"
        )
        parts.append(
            f"t{i} AS MATERIALIZED (SELECT a.run_id, a.source, "
            f"greatest(0.0, 1.0 - coalesce((SELECT sum(m) FROM m{i} WHERE m{i}.run_id = a.run_id AND m{i}.source = a.source), 0.0)) AS missing, "
            f"coalesce((SELECT m FROM m{i} WHERE m{i}.run_id = a.run_id AND m{i}.source = a.source AND m{i}.id = a.source), 0.0) AS own "
            f"FROM acc a WHERE a.iterations >= {i})"
        )
        parts.append(
            f"r{i} AS MATERIALIZED ("
            f"SELECT r.run_id, r.source, r.id, r.rank FROM r{i - 1} r JOIN acc a ON a.run_id = r.run_id AND a.source = r.source "
            f"WHERE a.iterations < {i} "
            f"UNION ALL SELECT run_id, source, id, 0.85 * m FROM m{i} WHERE id <> source AND 0.85 * m > 0 "
            f"UNION ALL SELECT run_id, source, source, 0.85 * own + 0.15 + 0.85 * missing FROM t{i})"
        )
    return "WITH " + ",\n".join(parts) + "\n"


def _ppr_final_sql(cap: int | None = None) -> str:
    n = ORACLE_ITERATIONS if cap is None else cap
    return _ppr_ctes(n, cap) + f"SELECT run_id, source, id, rank FROM r{n}"


PPR_SQL = _ppr_final_sql()
PPR_RESUME_SQL = PPR_SQL
PPR_STEP_SQL = _ppr_final_sql(cap=1)
PPR_INIT_SQL = _ppr_ctes(0) + "SELECT run_id, source, id, rank FROM r0"

PPR_TOP_SQL = (
    _ppr_ctes(ORACLE_ITERATIONS)
    + f"""SELECT run_id, source, position, id, round_even(rank, 5) AS rank FROM (
  SELECT s.run_id, s.source, v.id, coalesce(r.rank, 0.0) AS rank, s.top_k,
         (row_number() OVER (PARTITION BY s.run_id, s.source
                             ORDER BY round(coalesce(r.rank, 0.0), 12) DESC, v.id DESC))::INT AS position
  FROM acc s JOIN v ON true
  LEFT JOIN r{ORACLE_ITERATIONS} r ON r.run_id = s.run_id AND r.source = s.source AND r.id = v.id
) WHERE position <= top_k"""
)

PPR_MISSING_MASS_SQL = _ppr_ctes(ORACLE_ITERATIONS) + "\nUNION ALL\n".join(
    f"SELECT run_id, source, {i}::INT AS iteration, missing FROM t{i}" for i in range(1, ORACLE_ITERATIONS + 1)
)

PPR_ITERATION_STATS_SQL = _ppr_ctes(ORACLE_ITERATIONS) + "\nUNION ALL\n".join(
    f"""SELECT g.run_id, {i}::INT AS iteration,
       (SELECT count(*) FROM v)::BIGINT AS nodes, (SELECT sum(out_degree) FROM v)::BIGINT AS edges,
       (SELECT count(*) FROM r{i - 1} r WHERE r.run_id = g.run_id AND r.rank > 0)::BIGINT AS active,
       (SELECT coalesce(sum(v.out_degree), 0) FROM r{i - 1} r JOIN v ON v.id = r.id
         WHERE r.run_id = g.run_id AND r.rank > 0)::BIGINT AS messages,
       (SELECT count(DISTINCT o.dst) FROM r{i - 1} r JOIN outside o ON o.src = r.id
         WHERE r.run_id = g.run_id AND r.rank > 0)::BIGINT AS missing_nodes
FROM (SELECT DISTINCT run_id FROM acc WHERE iterations >= {i}) g"""
    for i in range(1, ORACLE_ITERATIONS + 1)
)

LOG_MASS_SUM_SQL = _ppr_ctes(ORACLE_ITERATIONS) + "\nUNION ALL\n".join(
    f"SELECT m.run_id, m.source, m.id, ln(m.m) AS log_mass FROM m{i} m "
    f"JOIN acc a ON a.run_id = m.run_id AND a.source = m.source WHERE a.iterations = {i} AND m.m > 0"
    for i in range(1, ORACLE_ITERATIONS + 1)
)

LINK_SUGGESTIONS_SQL = rf"""
WITH v AS MATERIALIZED ({GRAPH_VERTICES_SQL}),
e AS MATERIALIZED (SELECT l.src, l.dst, count(*) / any_value(v.out_degree) AS chance
                   FROM ({GRAPH_FROM_ADJACENCY_SQL}) l JOIN v ON v.id = l.src GROUP BY l.src, l.dst),
s AS (SELECT a.src AS id, b.dst AS suggested, sum(a.chance * b.chance) AS score
      FROM e a JOIN e b ON b.src = a.dst WHERE b.dst IN (SELECT id FROM v) AND b.dst <> a.src GROUP BY a.src, b.dst)
SELECT id, position, suggested, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY id ORDER BY round(score, 12) DESC, suggested DESC))::INT AS position
  FROM s ANTI JOIN e ON e.src = s.id AND e.dst = s.suggested
) WHERE position <= 10
"""

GRAPH_REGIONS_SQL = rf"""
WITH RECURSIVE v AS MATERIALIZED ({GRAPH_VERTICES_SQL}),
e AS MATERIALIZED (SELECT DISTINCT src, dst FROM ({GRAPH_FROM_ADJACENCY_SQL}) WHERE src <> dst AND dst IN (SELECT id FROM v)),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b),
c AS MATERIALIZED (SELECT x.a AS id, min(x.b) AS component FROM r x JOIN r y ON y.a = x.b AND y.b = x.a GROUP BY x.a),
core AS MATERIALIZED (SELECT component AS id FROM c GROUP BY component ORDER BY count(*) DESC, component LIMIT 1),
near(id) AS (SELECT id FROM core
             UNION SELECT CASE WHEN e.src = near.id THEN e.dst ELSE e.src END FROM near JOIN e ON near.id IN (e.src, e.dst))
SELECT c.id, c.component,
       CASE WHEN c.component IN (SELECT id FROM core) THEN 'core'
            WHEN c.id IN (SELECT a FROM r WHERE b IN (SELECT id FROM core)) THEN 'in'
            WHEN c.id IN (SELECT b FROM r WHERE a IN (SELECT id FROM core)) THEN 'out'
            WHEN c.id IN (SELECT id FROM near) THEN 'tendril' ELSE 'apart' END AS region
FROM c
"""


# ---------------------------------------------------------------------------
# jobs


def saved_records(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Parse the adjacency lines, quarantine rejects, save the node records; fail on duplicates."""
    # Parse once for both outputs; a lost cached block is re-parsed from the input.
    parsed = graph.parse_records(adjacency_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    graph.rejected(parsed).write.parquet(f"{run_dir}/rejects")
    recs = materialize(graph.accepted(parsed), f"{run_dir}/records")
    parsed.unpersist()
    graph.assert_unique_nodes(graph.vertices(recs))
    return recs


def graph_from_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link list (src, pos, dst) of the valid records."""
    return graph.edges(saved_records(spark, data_dir, new_run_dir(spark, "graph_from_adjacency")))


def graph_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node record with its out-degree."""
    return graph.vertices(graph.records(adjacency_lines(spark, data_dir)))


def adjacency_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that are not lists of decimal node ids."""
    return graph.rejects(adjacency_lines(spark, data_dir))


def graph_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, links and nodes with out-links."""
    return graph.graph_stats(graph.vertices(graph.records(adjacency_lines(spark, data_dir))))


def graph_missing_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets without a record, with their link counts."""
    recs = saved_records(spark, data_dir, new_run_dir(spark, "graph_missing_nodes"))
    return graph.missing_nodes(graph.edges(recs), graph.vertices(recs))


def graph_partition_job(spark: SparkSession, data_dir: str, by: str = "hash") -> DataFrame:
    """Write the records into 16 id-sorted parts (hash or range) and read the links back."""
    run = new_run_dir(spark, "graph_partition")
    recs = saved_records(spark, data_dir, run)
    graph.write_partitioned_graph(recs, f"{run}/parts", GRAPH_PARTS, by)
    return graph.edges(spark.read.parquet(f"{run}/parts"))


def graph_partition_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records into 16 parts of consecutive node ids and read (part, id, neighbours) back."""
    run = new_run_dir(spark, "graph_partition_range")
    recs = saved_records(spark, data_dir, run)
    laid = graph.partition_records(recs, GRAPH_PARTS, "range")
    laid.select(F.spark_partition_id().alias("part"), "id", F.col("links").alias("neighbours")).write.parquet(f"{run}/parts")
    return spark.read.parquet(f"{run}/parts")


def link_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nodes each node is most likely to reach in two random steps and doesn't link to yet."""
    run = new_run_dir(spark, "link_suggestions")
    return suggestions.link_suggestions(saved_records(spark, data_dir, run), f"{run}/steps")


def graph_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's strongly connected component, and where it lies around the largest one."""
    run = new_run_dir(spark, "graph_regions")
    recs = saved_records(spark, data_dir, run)
    return regions.graph_regions(graph.vertices(recs), graph.edges(recs), f"{run}/regions")


@dataclass
class PageRankSetup:
    run_dir: str
    recs: DataFrame
    verts: DataFrame
    sources: DataFrame
    graph: pagerank.PreparedGraph

    @property
    def base(self) -> str:
        return f"{self.run_dir}/ranks"

    def ends(self, offset: int = 0) -> list[tuple[int, int]]:
        """(run_id, last iteration + offset) per accepted run: the request batch, one row per run."""
        rows = self.sources.select("run_id", "iterations").distinct().collect()
        return [(r["run_id"], r["iterations"] + offset) for r in rows]


def pagerank_setup(spark: SparkSession, data_dir: str, label: str) -> PageRankSetup:
    run = new_run_dir(spark, label)
    recs = saved_records(spark, data_dir, run)
    verts = graph.vertices(recs)
    sources = materialize(pagerank.accepted_sources(ppr_runs(spark, data_dir), verts), f"{run}/sources")
    return PageRankSetup(run, recs, verts, sources, pagerank.prepare_graph(recs, verts))


def run_all(setup: PageRankSetup) -> None:
    """Every accepted run from the initial state to its requested iteration count."""
    pagerank.personalized_pagerank(setup.sources.withColumn("last", F.col("iterations")), setup.graph, setup.base)


def ppr_run_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each request: parsed source count and verdict."""
    verts = graph.vertices(graph.records(adjacency_lines(spark, data_dir)))
    return pagerank.check_runs(ppr_runs(spark, data_dir), verts)


def ppr_init_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All mass on each source of every accepted run."""
    verts = graph.vertices(graph.records(adjacency_lines(spark, data_dir)))
    init = pagerank.initial_ranks(pagerank.accepted_sources(ppr_runs(spark, data_dir), verts))
    return init.select("run_id", "source", "id", "rank")


def ppr_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One iteration from the initial state, for every source of every accepted run."""
    s = pagerank_setup(spark, data_dir, "ppr_step")
    state = pagerank.step(pagerank.initial_ranks(s.sources), s.sources, s.graph)
    return materialize(state, f"{s.run_dir}/step").select("run_id", "source", "id", "rank")


def ppr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ranks of every accepted run; a snapshot is saved after each iteration."""
    s = pagerank_setup(spark, data_dir, "ppr")
    run_all(s)
    s.graph.release()
    return pagerank.final_ranks(spark, s.base, s.ends())


def ppr_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request to half its iterations, stop, restart from the snapshot, finish."""
    s = pagerank_setup(spark, data_dir, "ppr_resume")
    half = F.floor(F.col("iterations") / 2).cast("int")
    pagerank.personalized_pagerank(s.sources.withColumn("last", half), s.graph, s.base)
    s.graph.release()
    restarted = pagerank.prepare_graph(s.recs, s.verts)
    start = s.sources.select("run_id", half.alias("first")).distinct()
    pagerank.personalized_pagerank(s.sources.withColumn("last", F.col("iterations")), restarted, s.base, start=start)
    restarted.release()
    return pagerank.final_ranks(spark, s.base, s.ends())


def ppr_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k nodes per source after each run; also prints ``Source:`` blocks."""
    s = pagerank_setup(spark, data_dir, "ppr_top")
    run_all(s)
    s.graph.release()
    top = pagerank.top_ranked(pagerank.final_ranks(spark, s.base, s.ends()), s.sources, s.verts)
    top = materialize(top, f"{s.run_dir}/top")
    text_files.write_report(pagerank.top_report(top), f"{s.run_dir}/report", ["run_id", "source", "position"])
    return top


def ppr_missing_mass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mass lost to dangling nodes and unknown targets, per source and iteration."""
    s = pagerank_setup(spark, data_dir, "ppr_missing_mass")
    run_all(s)
    s.graph.release()
    return pagerank.missing_mass(pagerank.load_history(spark, s.base))


def ppr_iteration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and iteration: graph size, active vectors, messages and unknown targets."""
    s = pagerank_setup(spark, data_dir, "ppr_iteration_stats")
    run_all(s)
    s.graph.release()
    return pagerank.iteration_stats(pagerank.load_history(spark, s.base), s.sources, s.graph)


def log_mass_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln of the mass each node gathers in a run's last iteration, summed in log space."""
    s = pagerank_setup(spark, data_dir, "log_mass_sum")
    run_all(s)
    before_last = pagerank.final_ranks(spark, s.base, s.ends(offset=-1))
    return materialize(pagerank.log_mass(before_last, s.graph), f"{s.run_dir}/log_mass")


def graph_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node as ``{id [ranks] [neighbours]}``, ranks over each run's sources; saved as text."""
    s = pagerank_setup(spark, data_dir, "graph_dump")
    run_all(s)
    s.graph.release()
    final = pagerank.final_ranks(spark, s.base, s.ends())
    dump = materialize(graph.dump_lines(s.recs, pagerank.rank_vectors(final, s.verts, s.sources)), f"{s.run_dir}/dump_table")
    dump.select(F.concat_ws("\t", F.col("id").cast("string"), "line").alias("value")).write.text(f"{s.run_dir}/dump")
    return dump
