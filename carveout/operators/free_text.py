"""Masking names, numbers and addresses inside notes, messages and event texts.

Column masks leave free text readable: a note still names its patient. Here the
original values of a text's own patient are replaced by what the column masks
write for them.

All values of a patient become one pattern, so a text is read once, from the
left, and nothing that was put in is searched again. Only representatives are
masked, a few rows per practice: their values are written once, joined to the
texts by their owner, and the planner broadcasts them while they are small, so
texts are not shuffled. Other patients' texts pass through untested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import key_norm
from carveout.operators.masking import MATCHED, template_value
from carveout.operators.residual import FIELDS
from carveout.policy import MaskRule, TextRule

EDGE = r"[\p{L}\p{N}]"
"""What may not stand directly before or after a value."""


def _quoted(value: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def known_values(person: DataFrame, ids: DataFrame, rule: MaskRule) -> DataFrame:
    """``_owner``, ``_values`` (original and replacement, longest first) and ``_pattern`` of each representative.

    ``person`` holds the original values, ``ids`` the representatives' new
    identities and ``rule`` what it writes where. Blank values are left out.
    """
    assigned = {column.lower(): template for column, template in rule.assignments}
    listed = [c for c in FIELDS if c in assigned]
    cells = [
        F.struct((-F.char_length(F.trim(person[c]))).alias("size"), F.lit(i).alias("place"), F.trim(person[c]).alias("value"), template_value(assigned[c]).alias("new"))
        for i, c in enumerate(listed)
    ]
    people = person.join(ids, key_norm(person[rule.key]) == ids["_mk"]).select("_mk", F.array(*cells).alias("cells"))
    # An id that repeats in other letter case names the same patient.
    merged = people.groupBy(F.col("_mk").alias("_owner")).agg(F.array_sort(F.flatten(F.collect_list("cells"))).alias("cells"))
    values = F.filter("cells", lambda cell: cell["value"] != "")
    found = merged.select("_owner", F.transform(values, lambda cell: F.struct(cell["value"].alias("value"), cell["new"].alias("new"))).alias("_values")).where(F.size("_values") > 0)
    any_of = F.array_join(F.transform("_values", lambda v: _quoted(v["value"])), "|")
    return found.withColumn("_pattern", F.concat(F.lit(f"(?iu)(?<!{EDGE})(?:"), any_of, F.lit(f")(?!{EDGE})")))


def _masked(text: Column) -> Column:
    """The text with every match replaced, as the parts between matches and the new values in turn."""
    new = lambda match: F.filter("_values", lambda v: F.rlike(match, F.concat(F.lit(r"(?iu)\A"), _quoted(v["value"]), F.lit(r"\z"))))[0]["new"]
    parts, matches = F.split(text, F.col("_pattern"), -1), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))
    return F.array_join(F.zip_with(parts, F.transform(matches, new), lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")


def mask_text(table: DataFrame, known: DataFrame, rule: TextRule) -> DataFrame:
    """``table`` with its owners' values replaced in one text column, plus a marker of the rows it changed.

    A value counts where no letter or digit touches it, ignoring letter case but
    not accents; of several that fit, the longest. Rows, their number and all
    other columns stay. ``known`` is :func:`known_values`, written.
    """
    text = table[rule.column]
    joined = table.join(known, key_norm(table[rule.key]) == known["_owner"], "left")
    hit = F.coalesce(F.rlike(text, F.col("_pattern")), F.lit(False))
    out = [F.when(hit, _masked(text)).otherwise(text).alias(c) if c.lower() == rule.column.lower() else table[c] for c in table.columns]
    return joined.select(*out, hit.alias(MATCHED))
