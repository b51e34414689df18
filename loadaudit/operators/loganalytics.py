"""Reports over job logs: the current run summary and the call feed.

Most reports read the current summary (one row per run); the rest read the
valid calls.  Per-run and per-program orderings avoid unbounded windows on
the call feed: top-k uses Spark's window group limit, which trims each map
partition to ``k`` rows per group before the shuffle, and suffix minima over a
run's calls are computed per block of sequence numbers first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadaudit.functions.classify import classify_program, split_target
from loadaudit.functions.timefmt import hour_start, seconds_between
from loadaudit.operators.joblog import RUN_KEY
from loadaudit.operators.ranking import group_median, group_row_number, group_running_sum
from loadaudit.operators.skew import join_dimension
from loadaudit.sources.storage import checkpointed


def program_classes(events: DataFrame) -> DataFrame:
    """Area, subject, load type, schema and table per distinct (program, target)."""
    pairs = events.filter(F.col("program_id").isNotNull()).select("program_id", "target").distinct()
    area, subject, load_type = classify_program(F.col("program_id"))
    with_cls = pairs.select("program_id", "target", area.alias("area"), subject.alias("subject"),
                            load_type.alias("load_type"))
    schema_name, table_name = split_target(F.col("program_id"), F.col("target"), F.col("subject"))
    return with_cls.withColumn("schema_name", schema_name).withColumn("table_name", table_name)


def daily_program_stats(summary: DataFrame) -> DataFrame:
    """Runs, outcomes, run time and loaded rows per program and run date."""
    secs = seconds_between(F.col("run_start"), F.col("run_end"))
    return summary.groupBy("program_id", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished") == "Y").alias("finished_runs"),
        F.count_if(F.col("finished") == "N").alias("open_runs"),
        F.count_if(F.col("result_code") == "99").alias("failed_runs"),
        F.coalesce(F.sum(secs), F.lit(0)).cast("bigint").alias("run_seconds"),
        F.max(secs).cast("bigint").alias("max_run_seconds"),
        F.sum("insert_count").cast("bigint").alias("insert_count"),
        F.sum("delete_count").cast("bigint").alias("delete_count"),
    )


def failed_runs(summary: DataFrame) -> DataFrame:
    """Runs whose latest recorded state is a failure."""
    return summary.filter(F.col("result_code") == "99").select(
        "program_id", "run_start", "run_date", "area", "schema_name", "table_name",
        "step_no", "error_no", "error_msg", "finished",
    )


def stuck_runs(summary: DataFrame, as_of: Column, idle_hours: int = 6) -> DataFrame:
    """Open runs whose last activity is more than ``idle_hours`` before ``as_of``."""
    last = F.coalesce(F.col("run_end"), F.col("run_start"))
    return summary.filter(
        (F.col("finished") == "N") & (last < as_of - F.make_interval(hours=F.lit(idle_hours)))
    ).select(
        "program_id", "run_start", "run_end", "step_no", "result_code",
        seconds_between(last, as_of).alias("idle_seconds"),
    )


def timed_calls(calls: DataFrame) -> DataFrame:
    """Enriched calls with both step times and ``seconds`` between them."""
    return calls.filter(F.col("step_start").isNotNull() & F.col("step_end").isNotNull()).withColumn(
        "seconds", seconds_between(F.col("step_start"), F.col("step_end"))
    )


def slowest_steps(calls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest calls of each program (ties: lower seq first)."""
    w = Window.partitionBy("program_id").orderBy(F.col("seconds").desc(), F.col("seq").asc())
    ranked = timed_calls(calls).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "program_id", F.col("rank").cast("int").alias("rank"), "seq", "run_start", "step_no",
        "step_name", "seconds",
    )


def step_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of step seconds per program step.

    ``percentile_approx`` merges partial sketches, so a busy step never needs
    all its values in one task; rank error is at most ``calls / accuracy``.
    """
    timed = timed_calls(calls).filter(F.col("step_no").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return timed.groupBy("program_id", "step_no").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("q")
    ).select(
        "program_id", "step_no", "calls",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
    )


def retried_steps(calls: DataFrame) -> DataFrame:
    """Steps logged more than once within a run, with attempts and final status."""
    return (
        calls.filter(F.col("step_no").isNotNull())
        .groupBy("program_id", "run_start", "step_no")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max_by("result_code", "seq").alias("last_result_code"),
        )
        .filter(F.col("attempts") > 1)
    )


# Sequence numbers per block when scanning a run's calls in seq order.
SEQ_BLOCK = 4096


def later_min_received(calls: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Adds ``later_min``: earliest ``received_at`` among the run's higher seqs.

    The suffix minimum is computed per block of ``block`` sequence numbers
    (one small window per block) and across blocks (one row per block), so a
    run with very many calls is spread over many tasks.
    """
    c = calls.withColumn("_blk", F.floor(F.col("seq") / block))
    blk_key = [*RUN_KEY, "_blk"]
    per_block = c.groupBy(*blk_key).agg(F.min("received_at").alias("_blk_min"))
    w_blocks = Window.partitionBy(*RUN_KEY).orderBy(F.col("_blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_blocks = per_block.withColumn("_after_blk", F.min("_blk_min").over(w_blocks)).drop("_blk_min")
    w_in = Window.partitionBy(*blk_key).orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_block = c.withColumn("_in_blk", F.min("received_at").over(w_in))
    joined = in_block.join(later_blocks, blk_key, "left")
    return joined.withColumn(
        "later_min", F.least(F.col("_in_blk"), F.col("_after_blk"))
    ).drop("_blk", "_in_blk", "_after_blk")


def late_arrivals(calls: DataFrame) -> DataFrame:
    """Calls received after a later call of the same run, with the lag."""
    marked = later_min_received(calls.select(*RUN_KEY, "seq", "received_at"))
    return marked.filter(F.col("later_min") < F.col("received_at")).select(
        "seq", "program_id", "run_start", "received_at",
        seconds_between(F.col("later_min"), F.col("received_at")).alias("lag_seconds"),
    )


def duplicate_calls(events: DataFrame) -> DataFrame:
    """Seqs delivered more than once, with the number of copies."""
    return (
        events.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("program_id").alias("program_id"),
            F.max("run_start").alias("run_start"),
            F.max("received_at").alias("received_at"),
        )
        .filter(F.col("copies") > 1)
    )


def failure_streaks(summary: DataFrame, min_runs: int = 3) -> DataFrame:
    """Maximal streaks of consecutive failed runs per program (gaps and islands).

    A run's position among its program's runs minus its position among the
    program's failed runs is constant along a streak.  Both positions come
    from range-partitioned row numbers, so a program with very many runs is
    spread over many tasks.
    """
    failed = F.coalesce(F.col("result_code") == "99", F.lit(False))
    runs = summary.select("program_id", "run_start", failed.alias("failed"))
    order = [F.col("run_start").asc()]
    numbered = group_row_number(runs, ["program_id"], order, "n_all")
    fails = group_row_number(numbered.filter("failed"), ["program_id"], order, "n_failed")
    return (
        fails.withColumn("island", F.col("n_all") - F.col("n_failed"))
        .groupBy("program_id", "island")
        .agg(
            F.min("run_start").alias("first_run_start"),
            F.max("run_start").alias("last_run_start"),
            F.count(F.lit(1)).alias("runs"),
        )
        .filter(F.col("runs") >= min_runs)
        .drop("island")
    )


def base_date_lag(summary: DataFrame) -> DataFrame:
    """Runs whose base date is not the usual one for the day they ran."""
    bd = F.col("base_date")
    daily_date = F.when(bd.rlike(r"^[0-9]{8}\z"), F.try_to_date(bd, "yyyyMMdd"))
    is_daily = daily_date.isNotNull() & (F.date_format(daily_date, "yyyyMMdd") == bd)
    is_monthly = bd.rlike(r"^[0-9]{6}\z")
    run_day = F.to_date("run_start")
    expected = F.when(is_daily, F.date_format(F.date_sub(run_day, 1), "yyyyMMdd")).when(
        is_monthly, F.date_format(F.add_months(F.trunc(run_day, "month"), -1), "yyyyMM")
    )
    cadence = F.when(is_daily, F.lit("daily")).when(is_monthly, F.lit("monthly"))
    return (
        summary.select("program_id", "run_start", "base_date", expected.alias("expected"),
                       cadence.alias("cadence"))
        .filter(F.col("expected").isNotNull() & (F.col("base_date") != F.col("expected")))
    )


def table_load_volume(summary: DataFrame) -> DataFrame:
    """Rows inserted, deleted, read and rejected per target table and day."""
    return summary.groupBy("schema_name", "table_name", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("insert_count", "delete_count", "read_count", "reject_count")],
    ).withColumn("net_rows", F.col("insert_count") - F.col("delete_count"))


def concurrency_peak(summary: DataFrame) -> DataFrame:
    """Per wall-clock hour: runs active, runs started, and the peak overlap.

    A run is active over [run_start, run_end]; a missing or earlier end makes
    it active at its start only.  Starts and ends are first counted per
    instant, so a batch of runs started at once is one row.  Per-hour counts
    give the runs active at each hour's start (a running sum over days, spread over
    tasks, and one over each day's hours), and a running sum over each hour's
    instants gives the peak inside it.
    """
    ends = F.when(
        F.col("run_end").isNotNull() & (F.col("run_end") >= F.col("run_start")), F.col("run_end")
    ).otherwise(F.col("run_start"))
    events = summary.select(F.explode(F.array(
        F.struct(F.col("run_start").alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(ends.alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("event")).select("event.*")
    instants = checkpointed(events.groupBy("t").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
                            .withColumn("hour", hour_start(F.col("t"))))

    per_hour = instants.groupBy("hour").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    change = F.col("starts") - F.col("ends")
    per_day = per_hour.groupBy(F.col("hour").cast("date").alias("day")).agg(F.sum(change).alias("change"))
    days = instants.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).select(
        "lo", "hi", F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"))).alias("day"))
    closing = group_running_sum(days.join(per_day, "day", "left").fillna(0, ["change"]), [], [F.col("day").asc()],
                                F.col("change"), "at_close")
    midnight = F.col("day").cast("timestamp_ntz")
    hours = closing.withColumn("hour", F.explode(F.sequence(
        midnight, midnight + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR")))).filter("hour BETWEEN lo AND hi")
    cal = hours.join(per_hour, "hour", "left").fillna(0, ["starts", "ends"])
    # Active at the hour's first instant: started before it, not ended before it.
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    cal = cal.withColumn("at_open", F.col("at_close") - F.col("change") + F.coalesce(F.sum(change).over(earlier), F.lit(0)))

    # Starts at an instant count before its ends.
    swept = group_running_sum(instants, ["hour"], [F.col("t").asc()], F.col("starts") - F.col("ends"), "running")
    inner_peak = swept.filter("starts > 0").groupBy("hour").agg(F.max(F.col("running") + F.col("ends")).alias("inner"))
    out = cal.join(inner_peak, "hour", "left")
    return out.select(
        F.col("hour").alias("hour_start"),
        (F.col("at_open") + F.col("starts")).cast("bigint").alias("active_runs"),
        F.col("starts").cast("bigint").alias("started_runs"),
        F.greatest(F.col("at_open"), F.col("at_open") + F.coalesce(F.col("inner"), F.lit(0)))
        .cast("bigint")
        .alias("peak_runs"),
    )


def table_contention(summary: DataFrame) -> DataFrame:
    """Runs that wrote a table while others were writing it, with the number of those.

    A run writes over [run_start, run_end]; a missing or earlier end makes that
    its start only.  The runs that touch a run's interval are those that started
    by its end, less those that ended before its start.  Two running sums over
    each table's starts and ends count both, so pairs are never listed and no
    task holds all runs of a table.
    """
    group = ["schema_name", "table_name"]
    ends = F.greatest(F.coalesce("run_end", "run_start"), F.col("run_start"))
    writers = summary.filter(F.col("table_name").isNotNull() & ((F.col("insert_count") > 0) | (F.col("delete_count") > 0)))
    edges = writers.select(*RUN_KEY, *group, "result_code", F.explode(F.array(
        F.struct(F.col("run_start").alias("t"), F.lit(0).alias("is_end")),
        F.struct(ends.alias("t"), F.lit(1).alias("is_end")),
    )).alias("edge")).select("*", "edge.*").drop("edge")
    order = [F.col("t").asc(), F.col("is_end").asc()]  # at one instant, starts come first
    counted = group_running_sum(edges, group, order, 1 - F.col("is_end"), "started")
    counted = group_running_sum(counted, group, order, F.col("is_end"), "ended")
    others = F.sum(F.when(F.col("is_end") == 1, F.col("started")).otherwise(-F.col("ended"))) - 1
    return counted.groupBy(*RUN_KEY, *group, "result_code").agg(others.cast("bigint").alias("contenders")).filter(
        "contenders > 0")


def error_catalog(calls: DataFrame) -> DataFrame:
    """Error numbers of failed calls: reach, first sighting, most common message."""
    failed = calls.filter(F.col("result_code") == "99")
    reach = failed.groupBy("error_no").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(*RUN_KEY).alias("runs"),
        F.count_distinct("program_id").alias("programs"),
        F.min("step_start").alias("first_seen"),
    )
    msgs = (
        failed.filter(F.col("raw_error_msg").isNotNull())
        .groupBy("error_no", "raw_error_msg")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("error_no")
        .agg(F.min_by("raw_error_msg", F.struct(-F.col("n"), F.col("raw_error_msg"))).alias("top_message"))
    )
    return reach.join(msgs, "error_no", "left")


def rerun_rounds(summary: DataFrame) -> DataFrame:
    """Runs, rounds and the latest outcome per program and base date."""
    return summary.groupBy("program_id", "base_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("round").alias("rounds"),
        F.count_if(F.col("finished") == "Y").alias("finished_runs"),
        F.max("run_start").alias("last_run_start"),
        F.max_by(F.struct("result_code", "finished"), "run_start").alias("_last"),
    ).select(
        "program_id", "base_date", "runs", "rounds", "finished_runs", "last_run_start",
        F.col("_last.result_code").alias("last_result_code"),
        F.col("_last.finished").alias("last_finished"),
    )


def rowcount_outliers(
    calls: DataFrame, min_calls: int = 20, k: float = 5.0
) -> DataFrame:
    """Calls whose row count is far from the program step's median.

    The exact median and median absolute deviation both come from one table of
    how often each row count occurs per program step.
    """
    keys = ["program_id", "step_no"]
    base = calls.filter(F.col("step_no").isNotNull()).select(*keys, "seq", F.col("rows").alias("cnt"))
    counts = checkpointed(base.groupBy(*keys, "cnt").agg(F.count(F.lit(1)).alias("n")))
    enough = counts.groupBy(*keys).agg(F.sum("n").alias("calls")).filter(F.col("calls") >= min_calls).drop("calls")
    med = checkpointed(group_median(counts.join(enough, keys), keys, "cnt", "n", "median"))
    absdev = F.abs(F.col("cnt") - F.col("median"))
    # Two row counts may lie equally far from the median.
    devs = join_dimension(counts, med, keys).groupBy(*keys, absdev.alias("absdev")).agg(F.sum("n").alias("n"))
    usual = med.join(group_median(devs, keys, "absdev", "n", "mad"), keys)
    return join_dimension(base, usual, keys).filter(absdev > k * F.greatest(F.col("mad"), F.lit(1.0))).select(
        "seq", "program_id", "step_no", F.col("cnt").alias("row_count"), "median", "mad")


def _calendar_date(text: Column) -> Column:
    """The date that eight digits stand for; NULL if there is no such day."""
    parsed = F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
    return F.when(F.date_format(parsed, "yyyyMMdd") == text, parsed)


def missing_days(summary: DataFrame) -> DataFrame:
    """Base dates between a daily program's first and last with no finished run."""
    daily = summary.select("program_id", _calendar_date(F.col("base_date")).alias("d"), "finished").filter(
        F.col("d").isNotNull())
    span = daily.groupBy("program_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select("program_id", F.explode(F.sequence("lo", "hi")).alias("d"))
    done = daily.filter(F.col("finished") == "Y").select("program_id", "d").distinct()
    return days.join(done, ["program_id", "d"], "left_anti").select(
        "program_id", F.date_format("d", "yyyyMMdd").alias("base_date")
    )


def batch_day_close(summary: DataFrame) -> DataFrame:
    """Per base date: the programs due, how far they are, and which the day still waits for.

    A program is due on every date from its first to its last.  It is done once
    a run of that date finished without error, missing if it has no run, and
    otherwise failed or open by its latest run.  Runs are reduced to one row per
    program and date before dates without runs are added.
    """
    ended = F.when((F.col("finished") == "Y") & (F.col("result_code") == "00"), F.col("run_end"))
    dated = summary.select("program_id", _calendar_date(F.col("base_date")).alias("d"), "run_start", "result_code",
                           ended.alias("ended")).filter("d IS NOT NULL")
    ran = checkpointed(dated.groupBy("program_id", "d").agg(
        F.min("ended").alias("done_at"), F.max_by("result_code", "run_start").alias("last_code"),
        F.lit(True).alias("ran")))
    due = ran.groupBy("program_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        "program_id", F.explode(F.sequence("lo", "hi")).alias("d"))
    done, missing, failed = F.col("done_at").isNotNull(), F.col("ran").isNull(), F.col("last_code").eqNullSafe("99")
    # The latest time comes first, and of programs done at that time the smallest name.
    before = F.timestamp_diff("MICROSECOND", "done_at", F.lit("1970-01-01").cast("timestamp_ntz"))
    last = F.min(F.when(done, F.struct(before.alias("before"), "program_id", "done_at")))
    return due.join(ran, ["program_id", "d"], "left").groupBy("d").agg(
        F.count(F.lit(1)).alias("due"), F.count_if(done).alias("done"), F.count_if(~done & failed).alias("failed"),
        F.count_if(~done & ~missing & ~failed).alias("open"), F.count_if(missing).alias("missing"), last.alias("last"),
        F.array_sort(F.collect_list(F.when(~done, F.col("program_id")))).alias("waits_for"),
    ).select(F.date_format("d", "yyyyMMdd").alias("base_date"), "due", "done", "failed", "open", "missing",
             F.col("last.done_at").alias("last_done_at"), F.col("last.program_id").alias("last_program"), "waits_for")


def runtime_trend(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per program and week (starting Monday): runs, finished runs, and the
    approximate median and 95th percentile of run seconds of finished runs.

    Spotting a program whose runs grow slower week by week; the percentiles
    come from mergeable sketches, so a busy program never needs its runs in
    one task.
    """
    secs = seconds_between(F.col("run_start"), F.col("run_end"))
    done = F.when((F.col("finished") == "Y") & secs.isNotNull(), secs)
    q = F.percentile_approx(done, [0.5, 0.95], accuracy)
    return (
        summary.withColumn(
            "week_start",
            F.date_sub(F.to_date("run_start"), (F.dayofweek("run_start") + 5) % 7),
        )
        .groupBy("program_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(done).alias("finished_runs"),
            q.alias("q"),
        )
        .select(
            "program_id", "week_start", "runs", "finished_runs",
            F.col("q")[0].cast("bigint").alias("p50_seconds"),
            F.col("q")[1].cast("bigint").alias("p95_seconds"),
        )
    )


# Put for a word that isn't part of a message's template.
ANY_WORD = "<*>"


def error_templates(calls: DataFrame, min_calls: int = 2, min_percent: int = 5) -> DataFrame:
    """Messages of each error number that differ only in numbers or names, as one template.

    A word is kept if it has no digit and enough calls of the error number have
    it at the same place; others become ``ANY_WORD``, and neighbours of these
    one.  Messages are counted before their words are compared, so a frequent
    one is looked at once.
    """
    failed = calls.filter((F.col("result_code") == "99") & F.col("raw_error_msg").rlike(r"[^ \t\r\n]")).select(
        *RUN_KEY, "error_no", F.col("raw_error_msg").alias("message"))
    key = ["error_no", "message"]
    words = F.filter(F.split("message", r"[ \t\r\n]+"), lambda w: w != "")
    each = checkpointed(failed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))).select(
        *key, "n", F.posexplode(words).alias("place", "word"))
    totals = each.filter("place = 0").groupBy("error_no").agg(F.sum("n").alias("total"))
    kept = each.filter(~F.col("word").rlike("[0-9]")).groupBy("error_no", "place", "word").agg(
        F.sum("n").alias("have")).join(totals, "error_no").filter(
        (F.col("have") >= min_calls) & (F.col("have") * 100 >= F.col("total") * min_percent)).select(
        "error_no", "place", "word", F.col("word").alias("shown"))
    shown = F.struct("place", F.coalesce("shown", F.lit(ANY_WORD)).alias("w"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(shown)), lambda x: x["w"]), " ")
    templates = join_dimension(each, kept, ["error_no", "place", "word"], "left").groupBy(*key).agg(
        F.regexp_replace(text, r"<\*>( <\*>)+(?= |\z)", ANY_WORD).alias("template"))
    return join_dimension(failed, templates, key).groupBy("error_no", "template").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct(*RUN_KEY).alias("runs"),
        F.count_distinct("program_id").alias("programs"), F.min("message").alias("example"))
