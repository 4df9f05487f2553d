"""Birth dates widened until several persons share each.

A birth date, with sex and practice, often points to one person. Each date is
replaced by a span of dates, the narrowest that a pass from the earliest date on
finds: a span ends as soon as it holds enough persons and enough are left for
the next one. So no span could be divided into two that both hold enough.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import name_norm, strict_yyyymmdd

SPANS = "practice string, sex string, birth date, birth_from date, birth_to date, group_size bigint"


def birth_spans(births: DataFrame, least: int) -> DataFrame:
    """The span of each ``birth`` date among the persons of one ``practice`` and ``sex``.

    ``births`` has one row per person. Groups with fewer than ``least`` persons
    have no spans. Persons are counted per date first, so a task gets the
    calendar of one practice and sex, however many persons that has.
    """

    def divide(dates: pd.DataFrame) -> pd.DataFrame:
        dates = dates.sort_values("birth")
        left, held, span, spans = dates["n"].sum(), 0, 0, []
        if left < least:
            return pd.DataFrame(columns=["practice", "sex", "birth", "birth_from", "birth_to", "group_size"])
        for n in dates["n"]:
            spans.append(span)
            held, left = held + n, left - n
            if held >= least and left >= least:
                held, span = 0, span + 1
        by_span = dates.groupby(spans)
        ends = {"birth_from": by_span["birth"].transform("first"), "birth_to": by_span["birth"].transform("last")}
        return dates.assign(**ends, group_size=by_span["n"].transform("sum")).drop(columns="n")

    dates = births.where("birth is not null").groupBy("practice", "sex", "birth").agg(F.count(F.lit(1)).alias("n"))
    return dates.groupBy("practice", "sex").applyInPandas(divide, SPANS)


def coarsen_births(person: DataFrame, least: int, practice: str, sex: str, birth_date: str) -> DataFrame:
    """``person`` with ``birth_from``, ``birth_to`` and ``group_size`` in place of its birth date.

    Practice and sex compare without letter case and trailing blanks, and null is
    a value like any other. All three columns are null for persons without a
    valid date and where fewer than ``least`` persons are alike.
    """
    alike = {"practice": name_norm(person[practice]), "sex": name_norm(person[sex]), "birth": strict_yyyymmdd(person[birth_date])}
    spans = birth_spans(person.select(*[c.alias(name) for name, c in alike.items()]), least)
    same = [c.eqNullSafe(spans[name]) if name != "birth" else c == spans[name] for name, c in alike.items()]
    joined = person.join(spans, same, "left")
    at = [c.lower() for c in person.columns].index(birth_date.lower())
    new = [spans[c] for c in ("birth_from", "birth_to", "group_size")]
    return joined.select(*[person[c] for c in person.columns[:at]], *new, *[person[c] for c in person.columns[at + 1 :]])
