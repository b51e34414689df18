"""Program classification and target splitting for job logs.

A program id encodes where a batch job belongs.  The id is compared upper-cased
and untrimmed; the first matching prefix wins:

    MIG_  -> area MG,  subject MG,              load type INI
    AEB   -> area IF,  subject characters 4-6,  load type CHG
    WF_   -> area STG, subject characters 7-8,  CHG if character 4 is C else INI
    M     -> area DM,  subject characters 4-5,  INI if character 2 is I else CHG
    other -> area DW,  subject characters 4-5,  INI if character 2 is I else CHG

Interface jobs (``AEB``) keep the whole target as table name and use the
subject as schema; all others split ``schema.table`` at the first dot, and a
target without a dot gets schema ``ZZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chars(u: Column, pos: int, n: int) -> Column:
    return F.substring(u, pos, n)


def classify_program(program_id: Column) -> tuple[Column, Column, Column]:
    """(area, subject, load_type) of a program id."""
    u = F.upper(program_id)
    is_mig = u.startswith("MIG_")
    is_aeb = u.startswith("AEB")
    is_wf = u.startswith("WF_")
    is_dm = u.startswith("M")
    dm_dw_load = F.when(_chars(u, 2, 1) == "I", F.lit("INI")).otherwise(F.lit("CHG"))
    area = (
        F.when(is_mig, F.lit("MG"))
        .when(is_aeb, F.lit("IF"))
        .when(is_wf, F.lit("STG"))
        .when(is_dm, F.lit("DM"))
        .otherwise(F.lit("DW"))
    )
    subject = (
        F.when(is_mig, F.lit("MG"))
        .when(is_aeb, _chars(u, 4, 3))
        .when(is_wf, _chars(u, 7, 2))
        .otherwise(_chars(u, 4, 2))
    )
    load_type = (
        F.when(is_mig, F.lit("INI"))
        .when(is_aeb, F.lit("CHG"))
        .when(is_wf, F.when(_chars(u, 4, 1) == "C", F.lit("CHG")).otherwise(F.lit("INI")))
        .otherwise(dm_dw_load)
    )
    nulls = program_id.isNull()
    none = F.lit(None).cast("string")
    return (
        F.when(nulls, none).otherwise(area),
        F.when(nulls, none).otherwise(subject),
        F.when(nulls, none).otherwise(load_type),
    )


def split_target(program_id: Column, target: Column, subject: Column) -> tuple[Column, Column]:
    """(schema_name, table_name) of a target, with the interface-job exception."""
    is_aeb = F.upper(program_id).startswith("AEB")
    dot = F.instr(target, ".")
    schema = (
        F.when(target.isNull(), F.lit("ZZ"))
        .when(dot > 0, F.substring(target, F.lit(1), dot - 1))
        .otherwise(F.lit("ZZ"))
    )
    table = F.when(dot > 0, F.substring(target, dot + 1, F.length(target))).otherwise(target)
    return (
        F.when(is_aeb, subject).otherwise(schema),
        F.when(is_aeb, target).otherwise(table),
    )
