"""Batch job logs: logging calls to step detail and run summaries.

Every batch program calls the logger at each step.  A call carries the
program, its target table, the step number and name, the run start and the
step's start and end as ``yyyyMMddHHmmss`` text, a row count, an error number
and message, and a DML kind (``I`` insert, ``D`` delete, ``L`` read, ``R``
reject).  A *run* is (``program_id``, ``run_start``); ``seq`` orders the calls
of a run, and a repeated ``seq`` is an exact re-send.

The work is set-based: one projection validates and enriches every call, and
per-run state (first call, last call, count sums) comes from partially
aggregated group-bys keyed by run, so a run with very many calls never lands
in one task whole.  Per-run facts are joined back with ``join_dimension``,
which lets Spark split a hot run over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.functions.classify import classify_program, split_target
from loadaudit.functions.timefmt import hhmmss, is_compact_time, parse_compact_time, seconds_between
from loadaudit.operators.skew import join_dimension
from loadaudit.sources.storage import checkpointed

RUN_KEY = ["program_id", "run_start"]

# Step numbers from this value on close a run.
CLOSING_STEP = 998

SUMMARY_COLUMNS = [
    "program_id",
    "run_start",
    "area",
    "subject",
    "load_type",
    "base_date",
    "run_end",
    "schema_name",
    "table_name",
    "step_no",
    "run_elapsed",
    "round",
    "insert_count",
    "delete_count",
    "read_count",
    "reject_count",
    "result_code",
    "finished",
    "error_no",
    "error_msg",
    "last_seq",
    "run_date",
]

DETAIL_COLUMNS = [
    "seq",
    "area",
    "program_id",
    "step_name",
    "base_date",
    "step_no",
    "run_start",
    "step_start",
    "step_end",
    "elapsed",
    "row_count",
    "result_code",
    "error_no",
    "error_msg",
]

COUNT_COLUMNS = ["insert_count", "delete_count", "read_count", "reject_count"]
# DML kind routed to each count column (exact, case-sensitive match).
KIND_OF_COUNT = {"insert_count": "I", "delete_count": "D", "read_count": "L", "reject_count": "R"}


# Seq numbers of a run that share one buffer.
CALLS_PER_BUFFER = 1024


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------


def _row_count_ok(c: Column) -> Column:
    t = F.trim(c)
    return t.rlike(r"^-?[0-9]+\z") & F.expr("try_cast(trim(row_count) AS BIGINT)").isNotNull()


def _base_month_ok(c: Column) -> Column:
    head = F.substring(c, 1, 6)
    month = F.substring(head, 5, 2).try_cast("int")
    return head.rlike(r"^[0-9]{6}\z") & (month >= 1) & (month <= 12)


def reject_reason(events: DataFrame) -> Column:
    """Reason a call cannot be recorded, NULL for a valid call.

    Checks run in order and the first failure names the reason: program id,
    run start, step start, step end, row count, base month.
    """
    return (
        F.when(F.col("program_id").isNull(), F.lit("program_id"))
        .when(~is_compact_time(F.col("run_start")), F.lit("run_start"))
        .when(
            F.col("step_start").isNotNull() & ~is_compact_time(F.col("step_start")),
            F.lit("step_start"),
        )
        .when(
            F.col("step_end").isNotNull() & ~is_compact_time(F.col("step_end")), F.lit("step_end")
        )
        .when(
            F.col("row_count").isNotNull() & ~F.coalesce(_row_count_ok(F.col("row_count")), F.lit(False)),
            F.lit("row_count"),
        )
        .when(
            F.col("base_date").isNotNull()
            & ~F.coalesce(_base_month_ok(F.col("base_date")), F.lit(False)),
            F.lit("base_date"),
        )
    )


def calls_once(events: DataFrame) -> DataFrame:
    """One row per ``seq``: rows that share a seq are identical re-sends."""
    return events.dropDuplicates(["seq"])


def checked_calls(events: DataFrame) -> DataFrame:
    """Distinct calls with a ``reason`` column (NULL when valid)."""
    return calls_once(events).withColumn("reason", reject_reason(events))


def rejected_calls(events: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct seq of an invalid call, with its reason."""
    # Copies of a call are equal, so most calls can go before the rest is shuffled.
    invalid = events.withColumn("reason", reject_reason(events)).filter(F.col("reason").isNotNull())
    return calls_once(invalid.select("seq", "program_id", "run_start", "reason"))


def valid_calls(events: DataFrame) -> DataFrame:
    """Distinct valid calls, still raw."""
    return checked_calls(events).filter(F.col("reason").isNull()).drop("reason")


# --------------------------------------------------------------------------
# Enrichment
# --------------------------------------------------------------------------


def step_no_text(step_no: Column) -> Column:
    """Step number as text, padded with '0' to three characters and cut to three."""
    return F.lpad(step_no.cast("string"), 3, "0")


def enrich(calls: DataFrame) -> DataFrame:
    """Parsed and derived fields of valid calls (one projection).

    Adds: ``run_start`` (parsed), ``step_start``, ``step_end`` (parsed),
    ``step_no_num`` (the raw number), ``step_no`` (text), ``rows``,
    classification, schema and table, ``round`` (NULL as ``' '``),
    ``result_code``, ``error_no``, ``error_msg`` (cleaned), ``raw_error_msg``,
    ``run_elapsed``, ``step_elapsed`` and the four routed counts.
    """
    area, subject, load_type = classify_program(F.col("program_id"))
    failed = ~(F.col("error_no").isNull() | (F.col("error_no") == "0"))
    rs = parse_compact_time(F.col("run_start"))
    ss = parse_compact_time(F.col("step_start"))
    se = parse_compact_time(F.col("step_end"))
    rows = F.coalesce(F.expr("try_cast(trim(row_count) AS BIGINT)"), F.lit(0).cast("bigint"))
    out = calls.select(
        "seq",
        "program_id",
        "target",
        "step_name",
        "base_date",
        F.col("step_no").alias("step_no_num"),
        step_no_text(F.col("step_no")).alias("step_no"),
        rs.alias("run_start"),
        ss.alias("step_start"),
        se.alias("step_end"),
        F.col("run_start").alias("run_start_text"),
        rows.alias("rows"),
        F.col("dml_kind"),
        F.coalesce(F.col("round"), F.lit(" ")).alias("round"),
        area.alias("area"),
        subject.alias("subject"),
        load_type.alias("load_type"),
        F.when(failed, F.lit("99")).otherwise(F.lit("00")).alias("result_code"),
        F.when(failed, F.col("error_no")).otherwise(F.lit("0")).alias("error_no"),
        F.when(failed, F.coalesce(F.col("error_msg"), F.lit(" "))).otherwise(F.lit(" ")).alias(
            "error_msg"
        ),
        F.when(failed, F.col("error_msg")).alias("raw_error_msg"),
        F.col("received_at"),
    )
    schema_name, table_name = split_target(F.col("program_id"), F.col("target"), F.col("subject"))
    out = out.withColumn("schema_name", schema_name).withColumn("table_name", table_name)
    out = out.withColumn(
        "run_elapsed", hhmmss(seconds_between(F.col("run_start"), F.col("step_end")))
    ).withColumn("step_elapsed", hhmmss(seconds_between(F.col("step_start"), F.col("step_end"))))
    for name, kind in KIND_OF_COUNT.items():
        out = out.withColumn(
            name, F.when(F.col("dml_kind") == kind, F.col("rows")).otherwise(F.lit(0).cast("bigint"))
        )
    return out


def enriched_calls(events: DataFrame) -> DataFrame:
    """Valid distinct calls, enriched."""
    return enrich(valid_calls(events))


# --------------------------------------------------------------------------
# Detail
# --------------------------------------------------------------------------


def first_seq_per_run(calls: DataFrame) -> DataFrame:
    """Lowest seq of each run (partially aggregated)."""
    return calls.groupBy(*RUN_KEY).agg(F.min("seq").alias("first_seq"))


def detail_rows(calls: DataFrame, first_seqs: DataFrame | None) -> DataFrame:
    """One detail row per enriched call.

    A call whose seq is its run's first (per ``first_seqs``) stores the run
    elapsed time, every other call the step elapsed time.  Without
    ``first_seqs`` every call stores its step elapsed time.
    """
    if first_seqs is None:
        with_first = calls.withColumn("first_seq", F.lit(None).cast("bigint"))
    else:
        with_first = join_dimension(calls, first_seqs, RUN_KEY, "left")
    elapsed = F.when(F.col("seq") == F.col("first_seq"), F.col("run_elapsed")).otherwise(
        F.col("step_elapsed")
    )
    return with_first.select(
        "seq",
        "area",
        "program_id",
        "step_name",
        "base_date",
        "step_no",
        "run_start",
        "step_start",
        "step_end",
        elapsed.alias("elapsed"),
        F.col("rows").alias("row_count"),
        "result_code",
        "error_no",
        "error_msg",
    )


def step_detail(events: DataFrame) -> DataFrame:
    """Detail rows of all valid calls of a batch of new runs."""
    calls = enriched_calls(events)
    return detail_rows(calls, first_seq_per_run(calls))


# --------------------------------------------------------------------------
# Run summary
# --------------------------------------------------------------------------

_FIRST_FIELDS = ["area", "subject", "load_type", "schema_name", "table_name", "base_date", "round"]
_LAST_FIELDS = [
    "step_no",
    "step_no_num",
    "step_end",
    "run_elapsed",
    "result_code",
    "error_no",
    "raw_error_msg",
]


def run_rollup(calls: DataFrame) -> DataFrame:
    """Per-run aggregate of enriched calls: first and last call, count sums.

    First and last are by ``seq`` (``min_by``/``max_by`` of a struct), never by
    arrival order.  All aggregates combine partially before the shuffle.
    """
    first = F.min_by(F.struct(*_FIRST_FIELDS), F.col("seq")).alias("first")
    last = F.max_by(F.struct(*_LAST_FIELDS), F.col("seq")).alias("last")
    return calls.groupBy(*RUN_KEY).agg(
        first,
        last,
        F.count(F.lit(1)).alias("calls"),
        F.max("seq").alias("last_seq"),
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
    )


def _closing(step_no_num: Column) -> Column:
    return F.coalesce(step_no_num >= CLOSING_STEP, F.lit(False))


def _new_run_columns() -> dict[str, Column]:
    """Summary columns of a run not stored before, over ``run_rollup`` output."""
    success = F.col("last.result_code") == "00"
    error_msg = (
        F.when(success, F.lit(" "))
        .when(F.col("last.raw_error_msg").isNotNull(), F.col("last.raw_error_msg"))
        .when(F.col("calls") == 1, F.lit(" "))
        .otherwise(F.lit(""))
    )
    finished = F.when(
        _closing(F.col("last.step_no_num")) & (F.col("calls") > 1), F.lit("Y")
    ).otherwise(F.lit("N"))
    return {
        "program_id": F.col("program_id"),
        "run_start": F.col("run_start"),
        "area": F.col("first.area"),
        "subject": F.col("first.subject"),
        "load_type": F.col("first.load_type"),
        "base_date": F.col("first.base_date"),
        "run_end": F.col("last.step_end"),
        "schema_name": F.col("first.schema_name"),
        "table_name": F.col("first.table_name"),
        "step_no": F.col("last.step_no"),
        "run_elapsed": F.col("last.run_elapsed"),
        "round": F.col("first.round"),
        **{c: F.col(c) for c in COUNT_COLUMNS},
        "result_code": F.col("last.result_code"),
        "finished": finished,
        "error_no": F.col("last.error_no"),
        "error_msg": error_msg,
        "last_seq": F.col("last_seq"),
        "run_date": F.to_date("run_start"),
    }


def summary_from_rollup(rolled: DataFrame) -> DataFrame:
    """Run summary rows of new runs from ``run_rollup``."""
    cols = _new_run_columns()
    return rolled.select(*[cols[c].alias(c) for c in SUMMARY_COLUMNS])


def batch_summary(events: DataFrame) -> DataFrame:
    """A new run summary, one row per run, from a batch of logging calls."""
    return summary_from_rollup(run_rollup(enriched_calls(events)))


def unapplied_calls(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Enriched calls not yet reflected in the stored summary.

    Adds ``stored_last_seq`` (NULL for runs not stored) and drops calls at or
    below it, which the stored summary already counts.
    """
    marks = stored.select(*RUN_KEY, F.col("last_seq").alias("stored_last_seq"))
    tagged = join_dimension(calls, marks, RUN_KEY, "left")
    return tagged.filter(
        F.col("stored_last_seq").isNull() | (F.col("seq") > F.col("stored_last_seq"))
    )


def _stored_side(stored: DataFrame) -> DataFrame:
    return stored.select(*[F.col(c).alias(f"s_{c}") for c in SUMMARY_COLUMNS])


def _outer_by_run(stored: DataFrame, per_run: DataFrame) -> DataFrame:
    s = _stored_side(stored)
    return s.join(
        per_run,
        (F.col("s_program_id") == F.col("program_id")) & (F.col("s_run_start") == F.col("run_start")),
        "full_outer",
    )


def _pick(joined_cols: dict[str, Column], updated: dict[str, Column],
          new: dict[str, Column]) -> list[Column]:
    """One projection over a stored/new full outer join: stored rows without
    calls pass through, stored rows with calls update, other rows are new."""
    is_stored = F.col("s_program_id").isNotNull()
    has_calls = F.col("program_id").isNotNull()
    out = []
    for c in SUMMARY_COLUMNS:
        out.append(
            F.when(is_stored & has_calls, updated[c])
            .when(is_stored, joined_cols[c])
            .otherwise(new[c])
            .alias(c)
        )
    return out


def merge_summary(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply enriched calls to a stored summary (insert new runs, update others).

    Calls at or below a stored run's ``last_seq`` are ignored.  A stored run
    keeps its descriptors, base date, round and run date, adds the routed
    counts and takes its last-call fields from the highest remaining seq; it
    is finished when that step closes the run.  Runs not stored are summarised
    exactly as a new batch.  Stored runs without calls pass through unchanged.
    One full outer join by run and one projection; no branches.
    """
    return merge_unapplied(stored, unapplied_calls(calls, stored))


def merge_unapplied(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """``merge_summary`` from calls already filtered by ``unapplied_calls``."""
    rolled = run_rollup(fresh.drop("stored_last_seq"))
    joined = _outer_by_run(stored, rolled)
    kept = {c: F.col(f"s_{c}") for c in SUMMARY_COLUMNS}
    success = F.col("last.result_code") == "00"
    updated = dict(kept)
    updated.update({
        "run_end": F.col("last.step_end"),
        "step_no": F.col("last.step_no"),
        "run_elapsed": F.col("last.run_elapsed"),
        **{c: F.col(f"s_{c}") + F.col(c) for c in COUNT_COLUMNS},
        "result_code": F.col("last.result_code"),
        "finished": F.when(_closing(F.col("last.step_no_num")), F.lit("Y")).otherwise(F.lit("N")),
        "error_no": F.col("last.error_no"),
        "error_msg": F.when(success, F.lit(" ")).otherwise(
            F.coalesce(F.col("last.raw_error_msg"), F.lit(""))
        ),
        "last_seq": F.col("last_seq"),
    })
    return joined.select(*_pick(kept, updated, _new_run_columns()))


def incremental_merge(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The whole updated summary after applying ``events`` to ``stored``."""
    return merge_summary(stored, enriched_calls(events))


def applied_detail(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Detail rows of the calls a merge applies.

    The first-call rule holds only for runs not stored: a call of a stored
    run is never its run's first.
    """
    calls = enriched_calls(events)
    fresh = unapplied_calls(calls, stored)
    firsts = first_seq_per_run(fresh.filter(F.col("stored_last_seq").isNull()))
    return detail_rows(fresh.drop("stored_last_seq"), firsts)


def summary_as_of(stored: DataFrame, events: DataFrame, instant: Column) -> DataFrame:
    """The summary as it stood at ``instant``: only calls received by then."""
    return incremental_merge(stored, events.filter(F.col("received_at") <= instant))


# --------------------------------------------------------------------------
# Buffered flush
# --------------------------------------------------------------------------


def buffered_flush(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Additive bulk merge of buffered calls; every flushed run ends finished.

    Per run the flushed calls sum their counts and take the maximum (in
    code-point order, NULLs ignored) of every state field, so ``99`` beats
    ``00``.  A stored run adds the counts and takes end time, elapsed time,
    status and ``last_seq`` from the flush, keeping its step number,
    descriptors, base date and round.
    """
    return flush_unapplied(stored, unapplied_calls(enriched_calls(events), stored))


def buffer_calls(calls: DataFrame, per_buffer: int = CALLS_PER_BUFFER) -> DataFrame:
    """Enriched calls as buffers: one row per run and block of ``per_buffer`` seq numbers.

    ``calls`` is an array of the block's calls in order of seq.  A block holds
    no more calls than it has numbers, so a run of any length becomes many
    buffers of a bounded size, built by as many tasks.
    """
    fields = [c for c in calls.columns if c not in RUN_KEY]
    block = F.floor(F.col("seq") / per_buffer).alias("block")
    call = F.struct("seq", *[c for c in fields if c != "seq"])
    return calls.groupBy(*RUN_KEY, block).agg(F.array_sort(F.collect_list(call)).alias("calls")).select(
        *RUN_KEY, "block", F.size("calls").cast("bigint").alias("n_calls"), "calls",
        F.to_date("run_start").alias("run_date"))


def buffered_calls(buffers: DataFrame) -> DataFrame:
    """The calls of buffers, one per seq also where a call was buffered twice."""
    return calls_once(buffers.select(*RUN_KEY, F.inline("calls")))


def flush_unapplied(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """``buffered_flush`` from calls already filtered by ``unapplied_calls``."""
    fresh = fresh.drop("stored_last_seq")
    maxed = ["area", "subject", "load_type", "schema_name", "table_name", "base_date", "round",
             "step_no", "run_end", "run_elapsed", "result_code", "error_no", "error_msg"]
    flushed = fresh.withColumn("run_end", F.col("step_end")).groupBy(*RUN_KEY).agg(
        *[F.max(c).alias(c) for c in maxed],
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        F.max("seq").alias("last_seq"),
    )
    joined = _outer_by_run(stored, flushed)
    kept = {c: F.col(f"s_{c}") for c in SUMMARY_COLUMNS}
    from_flush = {"run_end", "run_elapsed", "result_code", "error_no", "error_msg", "last_seq"}
    updated = dict(kept)
    updated.update({c: F.col(c) for c in from_flush})
    updated.update({c: F.col(f"s_{c}") + F.col(c) for c in COUNT_COLUMNS})
    updated["finished"] = F.lit("Y")
    new = {c: F.col(c) for c in SUMMARY_COLUMNS if c not in ("finished", "run_date")}
    new["finished"] = F.lit("Y")
    new["run_date"] = F.to_date("run_start")
    return joined.select(*_pick(kept, updated, new))


def flush_detail(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Detail rows of flushed calls; the count is the sum of the routed counts."""
    calls = enriched_calls(events)
    fresh = unapplied_calls(calls, stored)
    firsts = first_seq_per_run(fresh.filter(F.col("stored_last_seq").isNull()))
    return detail_rows(fresh.drop("stored_last_seq").withColumn("rows", routed_total()), firsts)


def routed_total() -> Column:
    """Sum of the four routed counts (0 for an unknown DML kind)."""
    return sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))


# --------------------------------------------------------------------------
# Staged runs: open until the first closing call
# --------------------------------------------------------------------------


def staged_runs(events: DataFrame) -> DataFrame:
    """Each run as an ``open`` or ``closed`` summary row.

    A call closes its run if its step is 998 or more or it failed; the first
    close is final and later calls are ignored.  The open state comes from
    the last non-closing call P before the close: its descriptors and its own
    counts plus those of earlier calls with a strictly lower step, so a
    retried step replaces its earlier attempt.  A closed run adds the closing
    call's counts and takes its step, end, elapsed time and status.
    """
    # Parsed once: the first close and the calls before it both need them.
    calls = checkpointed(enriched_calls(events).select(
        *RUN_KEY, "seq", "step_no_num", "area", "subject", "load_type", "schema_name", "table_name", "base_date",
        "round", "step_no", "step_end", "run_elapsed", "result_code", "error_no", "error_msg", *COUNT_COLUMNS,
    ))
    close_fields = ["area", "subject", "load_type", "schema_name", "table_name", "base_date", "round",
                    "step_no", "step_end", "run_elapsed", "result_code", "error_no", "error_msg",
                    *COUNT_COLUMNS]
    close_seq = F.when(_closing(F.col("step_no_num")) | (F.col("result_code") == "99"), F.col("seq"))
    closes = calls.groupBy(*RUN_KEY).agg(
        F.min(close_seq).alias("close_seq"), F.min_by(F.struct(*close_fields), close_seq).alias("c")
    )
    before = join_dimension(calls, closes.select(*RUN_KEY, "close_seq"), RUN_KEY).filter(
        F.col("close_seq").isNull() | (F.col("seq") < F.col("close_seq"))
    )
    # P is the run's last call before the close, so all others there are
    # earlier: the steps below P's own can be summed before P is known.
    p_fields = ["seq", "step_no_num", "area", "subject", "load_type", "schema_name", "table_name",
                "base_date", "round", "step_no", "step_end", "run_elapsed", *COUNT_COLUMNS]
    steps = before.groupBy(*RUN_KEY, "step_no_num").agg(
        F.max_by(F.struct(*p_fields), "seq").alias("last"), *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
    )
    p_rows = steps.groupBy(*RUN_KEY).agg(F.max_by("last", "last.seq").alias("p"))
    earlier = steps.drop("last").join(p_rows.select(*RUN_KEY, F.col("p.step_no_num").alias("p_step")), RUN_KEY)
    earlier = earlier.filter("step_no_num < p_step").groupBy(*RUN_KEY).agg(
        *[F.sum(c).alias(f"e_{c}") for c in COUNT_COLUMNS]
    )
    runs = closes.join(p_rows, RUN_KEY, "left").join(earlier, RUN_KEY, "left")
    has_p = F.col("p").isNotNull()
    is_closed = F.col("close_seq").isNotNull()

    def desc(name: str) -> Column:
        return F.when(has_p, F.col(f"p.{name}")).otherwise(F.col(f"c.{name}"))

    def count(name: str) -> Column:
        zero = F.lit(0).cast("bigint")
        open_part = F.coalesce(F.col(f"p.{name}"), zero) + F.coalesce(F.col(f"e_{name}"), zero)
        return F.when(is_closed, open_part + F.col(f"c.{name}")).otherwise(open_part)

    def last(open_col: Column, close_col: Column) -> Column:
        return F.when(is_closed, close_col).otherwise(open_col)

    return runs.select(
        "program_id",
        "run_start",
        F.when(is_closed, F.lit("closed")).otherwise(F.lit("open")).alias("state"),
        *[desc(n).alias(n) for n in ("area", "subject", "load_type", "base_date")],
        last(F.col("p.step_end"), F.col("c.step_end")).alias("run_end"),
        *[desc(n).alias(n) for n in ("schema_name", "table_name")],
        last(F.col("p.step_no"), F.col("c.step_no")).alias("step_no"),
        last(F.col("p.run_elapsed"), F.col("c.run_elapsed")).alias("run_elapsed"),
        desc("round").alias("round"),
        *[count(n).alias(n) for n in COUNT_COLUMNS],
        last(F.lit("00"), F.col("c.result_code")).alias("result_code"),
        last(F.lit("N"), F.lit("Y")).alias("finished"),
        last(F.lit("0"), F.col("c.error_no")).alias("error_no"),
        last(F.lit(" "), F.col("c.error_msg")).alias("error_msg"),
        last(F.col("p.seq"), F.col("close_seq")).alias("last_seq"),
        F.to_date("run_start").alias("run_date"),
    )


# --------------------------------------------------------------------------
# Timing and retention
# --------------------------------------------------------------------------


def step_timing(events: DataFrame) -> DataFrame:
    """One timing row per distinct call, accepted or rejected.

    ``run_date`` is the day the call was received, in Asia/Seoul.
    """
    from loadaudit.functions.timefmt import seoul_date

    checked = checked_calls(events)
    started = parse_compact_time(F.col("step_start"))
    ended = parse_compact_time(F.col("step_end"))
    return checked.select(
        "seq",
        F.lit("sp_log").alias("procedure_name"),
        started.alias("started_at"),
        ended.alias("ended_at"),
        seconds_between(started, ended).alias("seconds"),
        "program_id",
        step_no_text(F.col("step_no")).alias("step_no"),
        F.coalesce(F.col("reason"), F.lit(" ")).alias("error_msg"),
        seoul_date(F.col("received_at")).alias("run_date"),
    )


def retained(summary: DataFrame, as_of: Column, days: int = 730) -> DataFrame:
    """Summary rows whose run date is later than ``as_of`` minus ``days``."""
    return summary.filter(F.col("run_date") > F.date_sub(as_of, days))
