"""Scheduler job definitions: the attribute/value export, reshaped and checked.

The export holds one row per (job, attribute, value).  Attribute names are
compared trimmed and upper-cased.  ``INCOND`` repeats once per predecessor,
each value naming it as ``<job>-OK ODAT AND``.

Dependency depth and cycles are graph questions answered with iterative
DataFrame joins over the edge list (one round per dependency level, or per
label-propagation step), checkpointing each round so lineage stays short.
No step gathers the graph into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.functions.text import norm_name, trim_ws
from loadaudit.functions.timefmt import seconds_between
from loadaudit.sources.storage import checkpointed

JOB_KEY = ["application", "job_group", "job_name"]

# The attributes of a job definition, in output order.
ATTRIBUTES = ["CMDLINE", "DAYSCAL", "DESCRIPTION", "INCOND", "MONTH", "TIMEFROM", "TIMEUNTIL"]
# Attributes every definition must carry (an input condition is optional).
REQUIRED = ["CMDLINE", "DAYSCAL", "DESCRIPTION", "MONTH", "TIMEFROM", "TIMEUNTIL"]

# Levels found in this many rounds are stored together, so that plans stay short.
LEVELS_PER_CHECKPOINT = 40


def _joined_sorted(values: Column) -> Column:
    arr = F.array_sort(F.collect_set(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, "\n"))


def pivot_definitions(attrs: DataFrame) -> DataFrame:
    """One row per job with its seven attributes as columns.

    Each attribute holds its distinct values in code-point order joined by a
    line break, or NULL if none.  Unknown attributes and NULL values are
    ignored, but their job still gets a row.
    """
    a = attrs.withColumn("attr", norm_name(F.col("attribute")))
    wide = a.groupBy(*JOB_KEY).pivot("attr", ATTRIBUTES).agg(
        _joined_sorted(F.col("value")).alias("v")
    )
    return wide.select(*JOB_KEY, *[F.col(n).alias(n.lower()) for n in ATTRIBUTES])


def dependency_edges(attrs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(jobs, edges): distinct job names, and job -> predecessor edges.

    The predecessor is the ``INCOND`` value's text before its first ``-OK``
    (the whole value if absent), trimmed; only predecessors that are jobs
    make edges.
    """
    jobs = attrs.select("job_name").distinct()
    conds = attrs.filter((norm_name(F.col("attribute")) == "INCOND") & F.col("value").isNotNull())
    pred = F.trim(F.split_part(F.col("value"), F.lit("-OK"), F.lit(1)))
    raw = conds.select(F.col("job_name").alias("job"), pred.alias("pred")).distinct()
    edges = raw.join(jobs.withColumnRenamed("job_name", "pred"), "pred", "left_semi")
    return jobs, edges


def dependency_levels(jobs: DataFrame, edges: DataFrame) -> DataFrame:
    """Scheduling depth of every job: 0 without predecessors, else 1 + the
    deepest predecessor; NULL on or behind a cycle.

    Each round settles the jobs whose predecessors are all settled, so the
    loop runs once per level of the dependency graph.
    """
    edges = checkpointed(edges)
    preds = edges.groupBy("job").agg(F.count(F.lit(1)).alias("predecessors"))
    base = checkpointed(jobs.join(preds.withColumnRenamed("job", "job_name"), "job_name", "left").fillna(
        0, ["predecessors"]))
    fresh = base.filter(F.col("predecessors") == 0).select("job_name", F.lit(0).alias("level"))
    waiting = base.filter(F.col("predecessors") > 0).select(
        "job_name", F.col("predecessors").alias("open"), F.lit(0).alias("deepest"))
    settled, rounds = fresh, 0
    while not fresh.isEmpty():
        done = edges.join(fresh.withColumnsRenamed({"job_name": "pred", "level": "pl"}), "pred").groupBy(
            F.col("job").alias("job_name")).agg(F.count(F.lit(1)).alias("n"), F.max("pl").alias("pl"))
        stepped = checkpointed(waiting.join(done, "job_name", "left").select(
            "job_name", (F.col("open") - F.coalesce("n", F.lit(0))).alias("open"),
            F.greatest("deepest", "pl").alias("deepest")))
        fresh = stepped.filter(F.col("open") == 0).select("job_name", (F.col("deepest") + 1).alias("level"))
        waiting = stepped.filter(F.col("open") > 0)
        settled, rounds = settled.unionByName(fresh), rounds + 1
        if rounds % LEVELS_PER_CHECKPOINT == 0:
            settled = checkpointed(settled)
    return base.join(settled, "job_name", "left").select(
        "job_name",
        F.col("predecessors").cast("bigint").alias("predecessors"),
        F.col("level").cast("int").alias("level"),
    )


def _trim_acyclic(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatedly drop nodes without incoming or outgoing edges; no cycle
    passes through them."""
    while True:
        has_out = edges.select(F.col("job").alias("n")).distinct()
        has_in = edges.select(F.col("pred").alias("n")).distinct()
        keep = checkpointed(nodes.join(has_out, "n", "left_semi").join(has_in, "n", "left_semi"))
        kept_edges = checkpointed(
            edges.join(keep.select(F.col("n").alias("job")), "job", "left_semi").join(
                keep.select(F.col("n").alias("pred")), "pred", "left_semi"
            )
        )
        if keep.count() == nodes.count():
            return keep, kept_edges
        nodes, edges = keep, kept_edges


def _propagate_min(nodes: DataFrame, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Per node, the smallest node name that reaches it along ``src -> dst``."""
    label = nodes.select("n", F.col("n").alias("lab"))
    while True:
        incoming = (
            edges.join(label.select(F.col("n").alias(src), F.col("lab").alias("l")), src)
            .groupBy(F.col(dst).alias("n"))
            .agg(F.min("l").alias("l"))
        )
        new = label.join(incoming, "n", "left").select(
            "n", F.least(F.col("lab"), F.coalesce(F.col("l"), F.col("lab"))).alias("lab")
        )
        new = checkpointed(new)
        changed = new.join(label, ["n", "lab"], "left_anti")
        if changed.isEmpty():
            return new
        label = new


def dependency_cycles(jobs: DataFrame, edges: DataFrame) -> DataFrame:
    """Jobs lying on a cycle, with the cycle's smallest job name and size.

    Strongly connected components by forward/backward minimum-label
    propagation: when the smallest name reaching a node equals the smallest
    name it reaches, that name is in the node's component and is its
    smallest member.  Settled components are removed and the rest repeat.
    """
    self_loops = edges.filter(F.col("job") == F.col("pred")).select(F.col("job").alias("n")).distinct()
    nodes = jobs.select(F.col("job_name").alias("n"))
    nodes, edges = _trim_acyclic(nodes, edges)
    found = None
    while not nodes.isEmpty():
        # fwd: smallest name reachable from the node (edges job -> pred).
        fwd = _propagate_min(nodes, edges, "pred", "job").withColumnRenamed("lab", "fwd")
        bwd = _propagate_min(nodes, edges, "job", "pred").withColumnRenamed("lab", "bwd")
        both = fwd.join(bwd, "n")
        done = checkpointed(
            both.filter(F.col("fwd") == F.col("bwd")).select("n", F.col("fwd").alias("cycle_id"))
        )
        found = done if found is None else checkpointed(found.unionByName(done))
        nodes = checkpointed(nodes.join(done, "n", "left_anti"))
        edges = checkpointed(
            edges.join(done.select(F.col("n").alias("job")), "job", "left_anti").join(
                done.select(F.col("n").alias("pred")), "pred", "left_anti"
            )
        )
    if found is None:
        return jobs.limit(0).select(
            "job_name", F.lit(None).cast("string").alias("cycle_id"), F.lit(0).cast("bigint").alias("size")
        )
    sizes = found.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("size"))
    comp = found.join(sizes, "cycle_id")
    on_cycle = comp.filter(F.col("size") > 1).unionByName(comp.join(self_loops, "n", "left_semi"))
    return on_cycle.select(F.col("n").alias("job_name"), "cycle_id",
                           F.col("size").cast("bigint").alias("size")).distinct()


def redundant_waits(jobs: DataFrame, edges: DataFrame) -> DataFrame:
    """Waits for a predecessor that the job waits for through a third job anyway.

    Jobs on one cycle count as one; a third job is on no cycle with the other
    two.  Each job's other predecessors are followed towards the predecessor in
    question, all at once.  The depth of every job serves as an index: a path
    only leads to jobs of smaller depth, so a step that goes as deep as the
    predecessor or deeper can't lead to it and isn't taken.  Returns
    ``job_name``, ``predecessor`` and ``via``, one such third job.
    """
    cycles = dependency_cycles(jobs, edges).select("job_name", "cycle_id")
    parts = checkpointed(jobs.join(cycles, "job_name", "left").select(
        "job_name", F.coalesce("cycle_id", "job_name").alias("part")))
    waits = checkpointed(
        edges.join(parts.select(F.col("job_name").alias("job"), F.col("part").alias("a")), "job")
        .join(parts.select(F.col("job_name").alias("pred"), F.col("part").alias("b")), "pred").filter("a <> b"))
    links = waits.select(F.col("a").alias("job"), F.col("b").alias("pred")).distinct()
    depth = dependency_levels(parts.select(F.col("part").alias("job_name")).distinct(), links)
    links = checkpointed(
        links.join(depth.select(F.col("job_name").alias("job"), F.col("level").alias("from")), "job")
        .join(depth.select(F.col("job_name").alias("pred"), F.col("level").alias("to")), "pred"))
    steps = links.select(F.col("job").alias("at"), F.col("pred").alias("next"), F.col("to").alias("depth"))
    # With a third job between, the depths differ by two or more.
    asked = links.filter(F.col("from") - F.col("to") >= 2).select("job", "pred", F.col("to").alias("floor"))
    ahead = checkpointed(asked.join(steps, asked["job"] == steps["at"]).filter("depth > floor").select(
        "job", "pred", "floor", F.col("next").alias("via"), F.col("next").alias("at")))
    found = ahead.select("job", "pred", "via").limit(0)
    while not ahead.isEmpty():
        reached = checkpointed(ahead.join(steps, "at").filter("next = pred OR depth > floor").groupBy(
            "job", "pred", "floor", F.col("next").alias("at")).agg(F.min("via").alias("via")))
        hits = reached.filter("at = pred").select("job", "pred", "via")
        found = found.unionByName(hits)
        ahead = checkpointed(reached.join(hits.select("job", "pred"), ["job", "pred"], "left_anti"))
    return waits.join(found.select(F.col("job").alias("a"), F.col("pred").alias("b"), "via"), ["a", "b"]).select(
        F.col("job").alias("job_name"), F.col("pred").alias("predecessor"), "via")


def _values(attrs: DataFrame, attribute: str) -> DataFrame:
    return attrs.filter((norm_name(F.col("attribute")) == attribute) & F.col("value").isNotNull())


def _command_token(attrs: DataFrame, index: int, name: str) -> DataFrame:
    tokens = F.split(F.trim(F.regexp_replace(F.col("value"), "\\s+", " ")), " ")
    found = _values(attrs, "CMDLINE").select("job_name", F.get(tokens, index).alias(name))
    return found.filter(F.col(name).isNotNull()).distinct()


def program_links(attrs: DataFrame) -> DataFrame:
    """(job_name, program): the third whitespace token of each command line."""
    return _command_token(attrs, 2, "program")


def table_lineage(attrs: DataFrame) -> DataFrame:
    """Which table feeds which through which job, and whether the job waits for the source's writers.

    A command line names its target fifth (shell, script, program, date,
    target); a description names a source in its first brackets.  ``writers``
    counts the other jobs with the source as target, ``awaited_writers`` those
    of them that are direct predecessors.
    """
    targets = _command_token(attrs, 4, "target_table")
    bracketed = trim_ws(F.regexp_extract("value", r"^[^\[]*\[([^\]]*)\]", 1))
    sources = _values(attrs, "DESCRIPTION").select("job_name", bracketed.alias("source_table")).filter(
        "source_table <> ''").distinct()
    edges = dependency_edges(attrs)[1].filter("job <> pred")
    written = targets.select(F.col("job_name").alias("pred"), F.col("target_table").alias("source_table"))
    writers = written.groupBy("source_table").agg(F.count(F.lit(1)).alias("all_writers"))
    awaited = edges.join(written, "pred").groupBy(F.col("job").alias("job_name"), "source_table").agg(
        F.count(F.lit(1)).alias("awaited"))
    itself = written.select(F.col("pred").alias("job_name"), "source_table", F.lit(1).alias("itself"))
    counted = (sources.join(writers, "source_table", "left").join(awaited, ["job_name", "source_table"], "left")
               .join(itself, ["job_name", "source_table"], "left").fillna(0, ["all_writers", "awaited", "itself"]))
    return counted.join(targets, "job_name").select(
        "source_table", "target_table", "job_name", (F.col("all_writers") - F.col("itself")).alias("writers"),
        F.col("awaited").alias("awaited_writers"))


def release_seconds(attrs: DataFrame) -> DataFrame:
    """(job_name, release): the latest valid ``TIMEFROM`` (HHmm) in seconds after midnight."""
    t = trim_ws(F.col("value"))
    seconds = F.substring(t, 1, 2).try_cast("bigint") * 3600 + F.substring(t, 3, 2).try_cast("bigint") * 60
    valid = _values(attrs, "TIMEFROM").filter(t.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"))
    return valid.groupBy("job_name").agg(F.max(seconds).alias("release"))


def usual_run_seconds(links: DataFrame, summary: DataFrame) -> DataFrame:
    """(job_name, run_seconds): the mean run times of the job's programs, each rounded down, added up."""
    seconds = seconds_between(F.col("run_start"), F.col("run_end"))
    per_program = summary.filter("finished = 'Y' AND run_end >= run_start").groupBy(
        F.col("program_id").alias("program")).agg(F.sum(seconds).alias("s"), F.count(F.lit(1)).alias("n"))
    return links.join(per_program, "program").groupBy("job_name").agg(F.sum(F.expr("s div n")).alias("run_seconds"))


def batch_forecast(jobs: DataFrame, edges: DataFrame, release: DataFrame, run_seconds: DataFrame) -> DataFrame:
    """When each job can start and end, in seconds after the batch day's midnight.

    A job starts at its release or when its last predecessor ends, whichever
    is later; ``waits_for`` names that predecessor if it ends after the
    release.  Jobs on or behind a cycle never start.  Each round settles the
    jobs whose predecessors are all settled.
    """
    edges = checkpointed(edges)
    preds = edges.groupBy(F.col("job").alias("job_name")).agg(F.count(F.lit(1)).alias("open"))
    base = checkpointed(jobs.join(preds, "job_name", "left").join(release, "job_name", "left").join(
        run_seconds, "job_name", "left").fillna(0, ["open", "release", "run_seconds"]))
    # The predecessor that ends last, the smallest name of those that tie, is the smallest of these.
    last = F.struct((-F.col("end_second")).alias("minus_end"), F.col("pred"))
    none = F.lit(None).cast("struct<minus_end: bigint, pred: string>")

    def settle(ready: DataFrame) -> DataFrame:
        waits = F.coalesce(-F.col("last.minus_end") > F.col("release"), F.lit(False))
        start = F.when(waits, -F.col("last.minus_end")).otherwise(F.col("release"))
        return ready.select("job_name", start.alias("start_second"), (start + F.col("run_seconds")).alias("end_second"),
                            F.when(waits, F.col("last.pred")).alias("waits_for"))

    waiting = base.withColumn("last", none)
    fresh, waiting = settle(waiting.filter("open = 0")), waiting.filter("open > 0")
    settled, rounds = fresh, 0
    while not fresh.isEmpty():
        done = edges.join(fresh.select(F.col("job_name").alias("pred"), "end_second"), "pred").groupBy(
            F.col("job").alias("job_name")).agg(F.count(F.lit(1)).alias("n"), F.min(last).alias("found"))
        stepped = checkpointed(waiting.join(done, "job_name", "left").select(
            "job_name", (F.col("open") - F.coalesce("n", F.lit(0))).alias("open"), "release", "run_seconds",
            F.least("last", "found").alias("last")))
        fresh, waiting = settle(stepped.filter("open = 0")), stepped.filter("open > 0")
        settled, rounds = settled.unionByName(fresh), rounds + 1
        if rounds % LEVELS_PER_CHECKPOINT == 0:
            settled = checkpointed(settled)
    return base.select("job_name", "run_seconds").join(settled, "job_name", "left")


def program_status(links: DataFrame, summary: DataFrame) -> DataFrame:
    """Per linked (job, program): the program's runs and its latest run's outcome."""
    per_program = summary.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("run_start").alias("last_run_start"),
        F.max_by(F.struct("result_code", "finished"), "run_start").alias("_last"),
    )
    return links.join(per_program, links["program"] == per_program["program_id"]).select(
        "job_name", "program", "runs", "last_run_start",
        F.col("_last.result_code").alias("last_result_code"),
        F.col("_last.finished").alias("last_finished"),
    )


def _with_successors(jobs: DataFrame, edges: DataFrame) -> DataFrame:
    """``jobs`` and all jobs that wait for one of them, directly or through others."""
    fresh = found = checkpointed(jobs)
    rounds = 0
    while not fresh.isEmpty():
        behind = edges.join(fresh.withColumnRenamed("job_name", "pred"), "pred", "left_semi")
        fresh = checkpointed(behind.select(F.col("job").alias("job_name")).distinct().join(found, "job_name", "left_anti"))
        found, rounds = found.unionByName(fresh), rounds + 1
        if rounds % LEVELS_PER_CHECKPOINT == 0:
            found = checkpointed(found)
    return found


def rerun_plan(attrs: DataFrame, status: DataFrame) -> DataFrame:
    """Jobs to run again after failures, in waves, with the tables they write.

    ``status`` has the latest outcome of each job's programs.  A job runs again
    if one of them failed or never finished, or if it waits for such a job.  Its
    wave comes after those of all its predecessors that run again; jobs on or
    behind a cycle of such jobs have none.
    """
    edges = checkpointed(dependency_edges(attrs)[1])
    failed = checkpointed(status.filter("last_result_code = '99' OR last_finished = 'N'").select("job_name").distinct())
    affected = checkpointed(_with_successors(failed, edges))
    # Whatever waits for an affected job is affected too, so only predecessors need a look.
    between = edges.join(affected.withColumnRenamed("job_name", "pred"), "pred", "left_semi")
    waves = dependency_levels(affected, between)
    targets = _command_token(attrs, 4, "target").groupBy("job_name").agg(
        F.array_sort(F.collect_set("target")).alias("targets"))
    return waves.join(failed.withColumn("failed", F.lit(True)), "job_name", "left").join(
        targets, "job_name", "left").select(
        "job_name", F.coalesce("failed", F.lit(False)).alias("failed"), F.col("level").alias("wave"),
        F.coalesce("targets", F.array().cast("array<string>")).alias("targets"))


def attribute_anomalies(attrs: DataFrame) -> DataFrame:
    """Jobs with missing or unknown attributes, irregular names or duplicate rows."""
    a = attrs.withColumn("attr", norm_name(F.col("attribute")))
    dups = attrs.groupBy(*JOB_KEY, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    dup_rows = dups.groupBy(*JOB_KEY).agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
    present = F.array_sort(F.collect_set(F.when(F.col("value").isNotNull(), F.col("attr"))))
    per_job = a.groupBy(*JOB_KEY).agg(
        present.alias("_present"),
        F.array_sort(F.collect_set(F.when(~F.col("attr").isin(*ATTRIBUTES), F.col("attr")))).alias(
            "unknown"
        ),
        F.array_sort(
            F.collect_set(F.when(F.col("attribute") != F.col("attr"), F.col("attribute")))
        ).alias("irregular"),
    )
    required = F.array(*[F.lit(r) for r in REQUIRED])
    out = per_job.join(dup_rows, JOB_KEY).select(
        *JOB_KEY,
        F.array_sort(F.array_except(required, F.col("_present"))).alias("missing"),
        "unknown",
        "irregular",
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
    )
    return out.filter(
        (F.size("missing") > 0) | (F.size("unknown") > 0) | (F.size("irregular") > 0)
        | (F.col("duplicate_rows") > 0)
    )
