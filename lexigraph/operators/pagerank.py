"""Multi-source personalized PageRank (PPR), run for a batch of requests at once.

For each source s, with alpha = 0.15 and V the ids that have a record:

    r0(v)   = [v = s]
    m(v)    = sum over links u->v, v in V, of r(u) / outdeg(u)
    missing = max(0, 1 - sum over V of m)
    r'(v)   = (1 - alpha) m(v) + [v = s] (alpha + (1 - alpha) missing)

outdeg counts every link (repeats, self-loops, links outside V); mass from dangling
nodes and mass sent outside V returns to the source.  Every (run, source) pair is
its own vector; all of them advance together in one job per iteration.

Physical plan of an iteration:

* the links into V, with their weight 1/outdeg(src), are hash-partitioned on ``src``
  and persisted once, so only the (sparse) rank state is shuffled to meet them;
* mass is summed per (run, source, node) with map-side partial aggregation, so a
  hub's in-links are combined before the shuffle;
* the per-source totals and the source's own mass are tiny aggregates of the same
  shuffled mass; the source row is computed from them and unioned with the other
  rows, so no second shuffle of the state is needed;
* the new state is written as a snapshot ``base/iteration=NNNN/run_id=R``; the next
  iteration reads it back, which cuts the lineage and lets a run resume from any
  finished iteration.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.functions.ids import decimal_id
from lexigraph.session import checkpointed

ALPHA = 0.15
# Ranks are compared on 12 decimals so that last-bit differences cannot reorder ties.
RANK_DECIMALS = 12


# ---------------------------------------------------------------------------
# requests


def request_items(runs: DataFrame) -> DataFrame:
    """(run_id, item, source): the comma-separated items of each request, trimmed.

    Empty items are dropped; ``source`` is NULL for an item that is not a decimal integer.
    """
    items = runs.select("run_id", F.explode(F.split("sources", ",", -1)).alias("_raw"))
    trimmed = items.select("run_id", F.btrim("_raw", F.lit(" ")).alias("item")).where(F.col("item") != "")
    return trimmed.select("run_id", "item", decimal_id(F.col("item")).alias("source"))


def check_runs(runs: DataFrame, verts: DataFrame) -> DataFrame:
    """(run_id, n_sources, accepted): a run is accepted when it names at least one id,
    every item is a decimal integer and every id has a node record."""
    items = request_items(runs)
    known = items.join(verts.select(F.col("id").alias("source"), F.lit(True).alias("_known")), "source", "left")
    per_run = known.groupBy("run_id").agg(
        F.count_distinct("source").alias("_n"),
        F.count_if(F.col("source").isNull()).alias("_bad"),
        F.count_if(F.col("source").isNotNull() & F.col("_known").isNull()).alias("_unknown"),
    )
    return (
        runs.select("run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("_n", F.lit(0)).cast("int").alias("n_sources"),
            (
                (F.coalesce("_n", F.lit(0)) > 0)
                & (F.coalesce("_bad", F.lit(0)) == 0)
                & (F.coalesce("_unknown", F.lit(0)) == 0)
            ).alias("accepted"),
        )
    )


def accepted_sources(runs: DataFrame, verts: DataFrame) -> DataFrame:
    """(run_id, source, iterations, top_k): distinct sources of every accepted run."""
    ok = check_runs(runs, verts).where("accepted").select("run_id")
    srcs = request_items(runs).select("run_id", "source").distinct()
    return srcs.join(ok, "run_id").join(runs.select("run_id", "iterations", "top_k"), "run_id")


# ---------------------------------------------------------------------------
# graph preparation


# A node's links are cut into chunks of at least this many links ...
MIN_CHUNK_LINKS = 100_000
# ... and of at least (all links / MAX_SPLIT_NODES), so that at most MAX_SPLIT_NODES
# nodes are ever split and the table of split nodes has a fixed bound.
MAX_SPLIT_NODES = 100_000


@dataclass
class PreparedGraph:
    """Links ready for iteration.

    ``links``: (src, salt, dst, w, t) for links into V, w = 1/outdeg(src),
    hash-partitioned on (src, salt); t is, on one link per src, the sum of w over
    src's links into V (else 0).  ``salt`` is 0 except on nodes with more than one
    chunk of links, whose links are spread round-robin over their chunks.
    ``split``: (src, salts ARRAY<INT>) for those nodes only; a rank on such a node is
    copied once per chunk, so no task receives all links of a hot node.
    ``outside``: (src, dst) for links whose target has no record.
    ``verts``: (id, out_degree).
    """

    links: DataFrame
    split: DataFrame
    outside: DataFrame
    verts: DataFrame
    n_split: int = 0

    def release(self) -> None:
        self.links.unpersist()


def prepare_graph(recs: DataFrame, verts: DataFrame) -> PreparedGraph:
    """Weight every link by 1/outdeg(src), split links by whether the target has a record.

    Every step here is skew-safe: the per-node share is a partially aggregated
    group-by, and the designated link of each node is found by an equi-join on the
    unique (src, pos) key, never by sorting one node's links in one task.
    """
    weighted = recs.where(F.size("links") > 0).select(
        F.col("id").alias("src"),
        F.posexplode("links").alias("pos", "dst"),
        (F.lit(1.0) / F.size("links")).alias("w"),
        F.size("links").alias("deg"),
    )
    ids = verts.select(F.col("id").alias("dst"))
    inside = weighted.join(ids, "dst", "left_semi")
    outside = weighted.join(ids, "dst", "left_anti").select("src", "dst")
    # One-row result: the number of links, which sets the chunk size.
    n_links = verts.agg(F.sum("out_degree")).first()[0] or 0
    chunk = max(MIN_CHUNK_LINKS, -(-n_links // MAX_SPLIT_NODES))
    chunks = F.ceil(F.col("deg") / F.lit(chunk)).cast("int")
    # t: the share of src's out-links that land in V, carried by its first inside link.
    share = inside.groupBy("src").agg(F.min("pos").alias("pos"), F.sum("w").alias("t"))
    links = (
        inside.join(share, ["src", "pos"], "left")
        .select(
            "src",
            F.when(chunks > 1, F.pmod(F.col("pos"), chunks)).otherwise(F.lit(0)).alias("salt"),
            "dst",
            "w",
            F.coalesce("t", F.lit(0.0)).alias("t"),
        )
        .repartition("src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    split = checkpointed(
        recs.where(F.size("links") > chunk).select(
            F.col("id").alias("src"),
            F.sequence(F.lit(0), F.ceil(F.size("links") / F.lit(chunk)).cast("int") - 1).alias("salts"),
        )
    )
    return PreparedGraph(links=links, split=split, outside=outside, verts=verts, n_split=split.count())


# ---------------------------------------------------------------------------
# iteration


def initial_ranks(sources: DataFrame) -> DataFrame:
    """(run_id, source, id, rank, missing): mass 1 on each source, one vector per source."""
    return sources.select(
        "run_id",
        "source",
        F.col("source").alias("id"),
        F.lit(1.0).alias("rank"),
        F.lit(None).cast("double").alias("missing"),
    )


def gathered_mass(ranks: DataFrame, graph: PreparedGraph) -> DataFrame:
    """(run_id, source, id, m): mass reaching each node of V from the given state."""
    msgs = fan_out(ranks.select("run_id", "source", F.col("id").alias("src"), "rank"), graph).join(graph.links, ["src", "salt"])
    return msgs.groupBy("run_id", "source", F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("m"))


def fan_out(state: DataFrame, graph: PreparedGraph) -> DataFrame:
    """``state`` keyed by ``src`` with a ``salt`` column: one row per chunk of src's links.

    The split-node table holds at most ``MAX_SPLIT_NODES`` rows by construction, so
    it is broadcast; every other node gets salt 0 without a shuffle.
    """
    salts = F.coalesce(F.col("salts"), F.array(F.lit(0)))
    return state.join(F.broadcast(graph.split), "src", "left").select(*state.columns, F.explode(salts).alias("salt"))


def step(ranks: DataFrame, sources: DataFrame, graph: PreparedGraph, alpha: float = ALPHA) -> DataFrame:
    """One iteration for every (run, source) in ``sources``.

    ``ranks`` is (run_id, source, id, rank, ...); returns (run_id, source, id, rank,
    missing) with ``missing`` set on the source's own row only.

    The whole iteration is one join and one aggregate.  A message u->v carries mass
    for v; the one link per u that holds u's inside share ``t`` also sends r(u) * t,
    the mass u puts into V, to the vector's own row as its total.  Partial
    aggregation folds those totals into one row per vector and map task before the
    shuffle, so the total costs no second pass over the mass.  Each source also
    sends itself an empty message, so a vector whose mass all left V (a dangling
    source) still gets its row.
    """
    msgs = (
        fan_out(ranks.select("run_id", "source", F.col("id").alias("src"), "rank"), graph)
        .join(graph.links, ["src", "salt"])
        .select("run_id", "source", "dst", (F.col("rank") * F.col("w")).alias("_x"), (F.col("rank") * F.col("t")).alias("_t"))
    )
    mass_row = F.struct(F.col("dst").alias("id"), F.col("_x").alias("m"), F.lit(0.0).alias("t"))
    total_row = F.struct(F.col("source").alias("id"), F.lit(0.0).alias("m"), F.col("_t").alias("t"))
    doubled = msgs.select(
        "run_id",
        "source",
        F.explode(F.when(F.col("_t") != 0, F.array(mass_row, total_row)).otherwise(F.array(mass_row))).alias("_e"),
    ).select("run_id", "source", "_e.id", "_e.m", "_e.t")
    seeds = sources.select("run_id", "source", F.col("source").alias("id"), F.lit(0.0).alias("m"), F.lit(0.0).alias("t"))
    gathered = doubled.unionByName(seeds).groupBy("run_id", "source", "id").agg(F.sum("m").alias("m"), F.sum("t").alias("t"))
    is_source = F.col("id") == F.col("source")
    missing = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("t"))
    rank = F.when(is_source, (1 - alpha) * F.col("m") + alpha + (1 - alpha) * missing).otherwise((1 - alpha) * F.col("m"))
    return gathered.select(
        "run_id",
        "source",
        "id",
        rank.alias("rank"),
        F.when(is_source, missing).alias("missing"),
    ).where(is_source | (F.col("rank") > 0))


FINISHED_SCHEMA = "iteration int, run_id bigint, attempt string"


class SnapshotExistsError(RuntimeError):
    """Raised when an iteration of a run would be written a second time."""


def finished_snapshots(spark: SparkSession, base: str, iteration: int | None = None) -> list[Row]:
    """(iteration, run_id, attempt) of every finished snapshot: one small row per run and iteration."""
    try:
        rows = spark.read.schema(FINISHED_SCHEMA).parquet(f"{base}/finished").collect()
    except AnalysisException:
        # Nothing has been finished yet.
        rows = []
    return [r for r in rows if iteration is None or r.iteration == iteration]


def saved_runs(spark: SparkSession, base: str, iteration: int) -> set[int]:
    """Run ids that have a finished snapshot of ``iteration``."""
    return {r.run_id for r in finished_snapshots(spark, base, iteration)}


def save_ranks(state: DataFrame, base: str, iteration: int, run_ids: list[int]) -> None:
    """Save the state of ``run_ids`` after iteration ``iteration``.

    A snapshot counts only once a marker names it, and the marker is written last, in one
    file.  What a stopped attempt left behind is never read.  A snapshot is never replaced:
    if any of ``run_ids`` already has this iteration, :class:`SnapshotExistsError` is
    raised, so a resumed run repeats no iteration and no saved file is ever deleted.
    """
    spark = state.sparkSession
    clash = saved_runs(spark, base, iteration) & set(run_ids)
    if clash:
        raise SnapshotExistsError(f"iteration {iteration} is already saved for runs {sorted(clash)}")
    attempt = uuid.uuid4().hex
    # As many files as tasks in all, not for each run.
    salts = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // max(len(run_ids), 1), 1)
    (
        state.select("run_id", "source", "id", "rank", "missing", F.lit(iteration).alias("iteration"))
        .repartition("run_id", F.pmod(F.hash("id"), F.lit(salts)))
        .write.partitionBy("iteration", "run_id")
        .parquet(f"{base}/ranks/attempt={attempt}")
    )
    done = spark.createDataFrame([(iteration, run, attempt) for run in run_ids], FINISHED_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{base}/finished")


def _read_snapshots(spark: SparkSession, base: str, finished: list[Row]) -> DataFrame:
    """(iteration, run_id, source, id, rank, missing) of the given snapshots."""
    schema = "source bigint, id bigint, rank double, missing double, attempt string, iteration int, run_id bigint"
    paths = sorted({f"{base}/ranks/attempt={r.attempt}" for r in finished})
    found = spark.read.schema(schema).option("basePath", f"{base}/ranks").parquet(*paths) if paths else spark.createDataFrame([], schema)
    return found.select("iteration", "run_id", "source", "id", "rank", "missing")


def load_ranks(spark: SparkSession, base: str, iteration: int, run_ids: list[int] | None = None) -> DataFrame:
    """(run_id, source, id, rank, missing) of iteration ``iteration``, optionally for some runs."""
    finished = [r for r in finished_snapshots(spark, base, iteration) if run_ids is None or r.run_id in run_ids]
    df = _read_snapshots(spark, base, finished).drop("iteration")
    return df if run_ids is None else df.where(F.col("run_id").isin(run_ids))


def load_history(spark: SparkSession, base: str) -> DataFrame:
    """Every finished snapshot under ``base``: (iteration, run_id, source, id, rank, missing)."""
    return _read_snapshots(spark, base, finished_snapshots(spark, base))


def personalized_pagerank(
    sources: DataFrame,
    graph: PreparedGraph,
    base: str,
    start: DataFrame | None = None,
    alpha: float = ALPHA,
) -> None:
    """Advance every run from its start iteration to its end iteration, saving each one.

    ``sources`` is (run_id, source, last) with ``last`` the iteration a run stops at.
    ``start`` is (run_id, first): the saved iteration each run resumes from; without it
    every run starts from the initial state, which is saved as iteration 0.
    The driver loops over iterations only; the run table it reads is the request
    batch (one row per run), not data.
    """
    spark = sources.sparkSession
    sources = sources.select("run_id", "source", "last")
    if start is None:
        bounds = sources.select("run_id", "last").distinct().withColumn("first", F.lit(0))
    else:
        bounds = sources.select("run_id", "last").distinct().join(start.select("run_id", "first"), "run_id")
    plan = [(r["run_id"], r["first"], r["last"]) for r in bounds.collect()]
    if not plan:
        return
    if start is None:
        save_ranks(initial_ranks(sources), base, 0, sorted(run for run, _, _ in plan))
    for i in range(min(p[1] for p in plan) + 1, max(p[2] for p in plan) + 1):
        active = sorted(run for run, first, last in plan if first < i <= last)
        if not active:
            continue
        prev = load_ranks(spark, base, i - 1, active)
        these = sources.where(F.col("run_id").isin(active)).select("run_id", "source")
        save_ranks(step(prev, these, graph, alpha), base, i, active)


def final_ranks(spark: SparkSession, base: str, ends: list[tuple[int, int]]) -> DataFrame:
    """(run_id, source, id, rank): the saved state of each run at its last iteration.

    ``ends`` lists (run_id, last iteration): one entry per request.
    """
    by_last: dict[int, list[int]] = {}
    for run, last in ends:
        by_last.setdefault(last, []).append(run)
    parts = [load_ranks(spark, base, last, runs) for last, runs in sorted(by_last.items())]
    if not parts:
        schema = "run_id bigint, source bigint, id bigint, rank double"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_id", "source", "id", "rank")


# ---------------------------------------------------------------------------
# reports over the ranks


def rank_key(c: str = "rank") -> F.Column:
    return F.round(F.col(c), RANK_DECIMALS)


def top_ranked(ranks: DataFrame, sources: DataFrame, verts: DataFrame) -> DataFrame:
    """(run_id, source, position, id, rank): top_k nodes per source, rank to 5 decimals.

    Candidates are all nodes with a record, zero-rank ones included; ties (on 12
    decimals) go to the larger id.  The state is sparse, so zero-rank candidates are
    drawn from the largest vertex ids: a source with p < top_k positive ranks needs
    at most top_k + p of them, which bounds the padding by the request, not the graph.
    """
    k = sources.select("run_id", "source", "top_k").distinct()
    w = Window.partitionBy("run_id", "source").orderBy(rank_key().desc(), F.col("id").desc())
    # The largest k of the request batch (one row): a literal bound lets Spark keep only
    # that many rows per vector in each task before the shuffle, so a vector spread
    # over millions of nodes is never sorted whole in one task.
    k_max = int(k.agg(F.max("top_k")).first()[0] or 0)
    positive = (
        ranks.where(rank_key() > 0)
        .join(k, ["run_id", "source"])
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(k_max))
        .where(F.col("position") <= F.col("top_k"))
    )
    # At most top_k rows per source, which several branches below read.
    positive = checkpointed(positive)
    counts = positive.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("_p"))
    need = (
        k.join(counts, ["run_id", "source"], "left")
        .select("run_id", "source", "top_k", F.coalesce("_p", F.lit(0)).alias("_p"))
        .where(F.col("_p") < F.col("top_k"))
    )
    widest = need.agg(F.max(F.col("top_k") + F.col("_p")).alias("m")).collect()[0]["m"] or 0
    pad = verts.select("id").orderBy(F.desc("id")).limit(int(widest))
    pad = pad.select("id", F.row_number().over(Window.orderBy(F.desc("id"))).alias("slot"))
    slots = need.select("run_id", "source", F.explode(F.sequence(F.lit(1), F.col("top_k") + F.col("_p"))).alias("slot"))
    zeros = (
        slots.join(F.broadcast(pad), "slot")
        .join(positive.select("run_id", "source", "id"), ["run_id", "source", "id"], "left_anti")
        .select("run_id", "source", "id", F.lit(0.0).alias("rank"))
    )
    cands = positive.select("run_id", "source", "id", "rank").unionByName(zeros).join(k, ["run_id", "source"])
    return (
        cands.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(k_max))
        .where(F.col("position") <= F.col("top_k"))
        .select("run_id", "source", F.col("position").cast("int").alias("position"), "id", F.bround("rank", 5).alias("rank"))
    )


def top_report(top: DataFrame) -> DataFrame:
    """Printed top lists: ``Source: id`` then ``node TAB rank`` lines.

    Returns (value, run_id, source, position); sort on the last three to print.
    """
    heads = top.select("run_id", "source").distinct().select(
        F.concat(F.lit("Source: "), F.col("source").cast("string")).alias("value"),
        "run_id",
        "source",
        F.lit(0).alias("position"),
    )
    lines = top.select(
        F.concat_ws("\t", F.col("id").cast("string"), F.format_string("%.5f", "rank")).alias("value"),
        "run_id",
        "source",
        "position",
    )
    return heads.unionByName(lines)


def missing_mass(history: DataFrame) -> DataFrame:
    """(run_id, source, iteration, missing) from the saved snapshots, iterations 1 and up."""
    return history.where((F.col("iteration") >= 1) & F.col("missing").isNotNull()).select(
        "run_id", "source", F.col("iteration").cast("int").alias("iteration"), "missing"
    )


def iteration_stats(history: DataFrame, sources: DataFrame, graph: PreparedGraph) -> DataFrame:
    """(run_id, iteration, nodes, edges, active, messages, missing_nodes) per run and iteration.

    ``active`` pairs are the (source, node) rows with rank > 0 before the iteration;
    ``messages`` sums their out-degrees; ``missing_nodes`` counts distinct targets
    without a record linked from an active node.
    """
    # Graph size: one aggregate row, used as two constants.
    size = graph.verts.agg(F.count(F.lit(1)).alias("nodes"), F.sum("out_degree").alias("edges")).first()
    nodes, edges = int(size["nodes"]), int(size["edges"] or 0)
    runs = sources.select("run_id", "iterations").distinct()
    before = (
        history.where(F.col("rank") > 0)
        .join(runs, "run_id")
        .where(F.col("iteration") < F.col("iterations"))
        .select("run_id", (F.col("iteration") + 1).alias("iteration"), "source", "id")
    )
    active = (
        before.join(graph.verts, "id")
        .groupBy("run_id", "iteration")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("out_degree").cast("bigint").alias("messages"))
    )
    lost = (
        before.select("run_id", "iteration", F.col("id").alias("src"))
        .distinct()
        .join(graph.outside, "src")
        .groupBy("run_id", "iteration")
        .agg(F.count_distinct("dst").alias("missing_nodes"))
    )
    return (
        active.join(lost, ["run_id", "iteration"], "left")
        .select(
            "run_id",
            F.col("iteration").cast("int").alias("iteration"),
            F.lit(nodes).cast("bigint").alias("nodes"),
            F.lit(edges).cast("bigint").alias("edges"),
            "active",
            "messages",
            F.coalesce("missing_nodes", F.lit(0)).cast("bigint").alias("missing_nodes"),
        )
    )


def log_mass(ranks: DataFrame, graph: PreparedGraph) -> DataFrame:
    """(run_id, source, id, log_mass): ln m(v), summed in log space so it stays finite.

    Each message is x = ln r(u) - ln outdeg(u).  Messages with the same whole part k are
    summed as exp(x - k), which neither under- nor overflows and merges before the
    shuffle.  A node then has one partial sum per whole part, at most some 750 for
    doubles, and they are added relative to the largest one.
    """
    msgs = (
        fan_out(ranks.where(F.col("rank") > 0).select("run_id", "source", F.col("id").alias("src"), "rank"), graph)
        .join(graph.links, ["src", "salt"])
        .select("run_id", "source", F.col("dst").alias("id"), (F.log(F.col("rank")) + F.log(F.col("w"))).alias("x"))
    )
    keys = ["run_id", "source", "id"]
    whole = F.floor("x")
    parts = msgs.groupBy(*keys, whole.alias("k")).agg(F.sum(F.exp(F.col("x") - whole)).alias("s"))
    nodes = parts.groupBy(*keys).agg(F.max("k").alias("_peak"), F.sort_array(F.collect_list(F.struct("k", "s"))).alias("_parts"))
    scaled = F.aggregate("_parts", F.lit(0.0), lambda total, p: total + p["s"] * F.exp((p["k"] - F.col("_peak")).cast("double")))
    return nodes.select(*keys, (F.col("_peak") + F.log(scaled)).alias("log_mass"))


def rank_vectors(ranks: DataFrame, verts: DataFrame, sources: DataFrame) -> DataFrame:
    """(id, ranks ARRAY<DOUBLE>): per node of ``verts``, its rank under each (run, source).

    The entries follow the (run_id, source) order of ``sources``, the request batch;
    absent ranks are 0.
    """
    place = F.row_number().over(Window.orderBy("run_id", "source"))
    places = sources.select("run_id", "source").distinct().withColumn("_place", place)
    size = places.count()
    per_node = ranks.join(places, ["run_id", "source"]).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("_place", "rank"))).alias("_m")
    )
    every = F.slice(F.sequence(F.lit(0), F.lit(size)), 2, size)
    vector = F.transform(every, lambda k: F.coalesce(F.try_element_at("_m", k), F.lit(0.0)))
    return verts.select("id").join(per_node, "id", "left").select("id", vector.alias("ranks"))
