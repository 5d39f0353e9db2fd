"""Card transactions for the public, without telling who made them.

The rows are divided by agency and date, again and again, into the smallest
groups that still hold several cardholders each; a released row only shows the
ranges of its group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import staged

#: Up to so many (agency, date, cardholder) combinations a group is divided to its end by one task.
AT_ONCE = 500_000
SIDES = ("agency_code", "day")


def balanced_cut(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, k: int) -> tuple[int, int] | None:
    """(cardholders on the smaller side, value) of the best cut after one of the
    ascending ``values``, or None if none leaves ``k`` on both sides.

    ``firsts`` and ``lasts`` count the cardholders whose smallest and greatest
    value it is: those before a cut have begun by then, those behind it haven't
    ended.
    """
    smaller = np.minimum(np.cumsum(firsts), lasts.sum() - np.cumsum(lasts))
    if not len(smaller) or smaller.max() < k:
        return None
    at = int(smaller.argmax())
    return int(smaller[at]), int(values[at])


def smallest_groups(columns: dict[str, np.ndarray], people: np.ndarray, k: int) -> list[np.ndarray]:
    """Row numbers of the groups that can't be cut any more."""
    left, found = [np.arange(len(people))], []
    while left:
        rows = left.pop()
        _, person = np.unique(people[rows], return_inverse=True)
        best = None
        for side in SIDES:
            values, place = np.unique(columns[side][rows], return_inverse=True)
            first, last = np.full(person.max() + 1, len(values)), np.zeros(person.max() + 1, int)
            np.minimum.at(first, person, place)
            np.maximum.at(last, person, place)
            count = lambda x, n=len(values): np.bincount(x, minlength=n)
            if (cut := balanced_cut(values, count(first), count(last), k)) and (best is None or cut[0] > best[0]):
                best = (*cut, side)
        if best:
            before = columns[best[2]][rows] <= best[1]
            left += [rows[before], rows[~before]]
        else:
            found.append(rows)
    return found


GROUPS = "agency_code int, day int, agency_from int, agency_to int, day_from int, day_to int"


def release_groups(used: DataFrame, k: int) -> DataFrame:
    """The group's ranges for every agency and day in ``used`` (agency_code, day,
    cardholder_id; distinct).

    Groups too large for one task are cut in rounds over all of them: only the
    number of cardholders that begin and end at each agency and day is gathered.
    The cuts are broadcast, so the rows of a large group stay spread over tasks.
    """

    def cut(spans: pd.DataFrame) -> pd.DataFrame:
        best = []
        for side, own in spans.groupby("side"):
            own = own.sort_values("value")
            if found := balanced_cut(*(own[c].to_numpy() for c in ("value", "firsts", "lasts")), k):
                best.append((*found, side))
        rows = [(spans["part"].iloc[0], side, value) for _, value, side in sorted(best)[-1:]]
        return pd.DataFrame(rows, columns=["part", "side", "value"])

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {side: rows[side].to_numpy() for side in SIDES}
        found = []
        for own in smallest_groups(columns, rows["cardholder_id"].to_numpy(str), k):
            cells = rows.iloc[own][[*SIDES]].drop_duplicates()
            ends = {f"{name}_{end}": pick(cells[side]) for name, side in (("agency", SIDES[0]), ("day", SIDES[1])) for end, pick in (("from", min), ("to", max))}
            found.append(cells.assign(**ends))
        return pd.concat(found)

    parts = staged(used.select(*SIDES, "cardholder_id", F.lit("").alias("part"), F.lit(False).alias("whole")), "release")
    while True:
        large = parts.where("not whole").groupBy("part").count().where(F.col("count") > AT_ONCE).select("part")
        if large.isEmpty():
            break
        ends = [pick(side).alias(f"{side}_{name}") for side in SIDES for name, pick in (("first", F.min), ("last", F.max))]
        people = parts.join(F.broadcast(large), "part").groupBy("part", "cardholder_id").agg(*ends)
        marks = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_{end}").alias("value"), F.lit(end).alias("end")) for side in SIDES for end in ("first", "last")))
        spans = people.select("part", F.inline(marks)).groupBy("part", "side", "value").agg(
            F.count_if(F.col("end") == "first").alias("firsts"), F.count_if(F.col("end") == "last").alias("lasts")
        )
        cuts = spans.groupBy("part").applyInPandas(cut, "part string, side string, value int")
        decided = large.join(F.broadcast(cuts), "part", "left").withColumn("large", F.lit(True))
        behind = F.when(F.col("side") == SIDES[0], F.col(SIDES[0])).otherwise(F.col(SIDES[1])) > F.col("value")
        parts = staged(
            parts.join(F.broadcast(decided), "part", "left").select(
                *SIDES,
                "cardholder_id",
                F.concat("part", F.when(F.col("side").isNull(), "").when(behind, "1").otherwise("0")).alias("part"),
                (F.col("whole") | (F.coalesce("large", F.lit(False)) & F.col("side").isNull())).alias("whole"),
            ),
            "release",
        )
    whole = parts.where("whole").select("part", *SIDES).distinct()
    ends = whole.groupBy("part").agg(F.min(SIDES[0]).alias("agency_from"), F.max(SIDES[0]).alias("agency_to"), F.min("day").alias("day_from"), F.max("day").alias("day_to"))
    return parts.where("not whole").groupBy("part").applyInPandas(divide, GROUPS).unionByName(whole.join(F.broadcast(ends), "part").drop("part"))


def anonymous_release(typed: DataFrame, k: int = 5) -> DataFrame:
    """Every transaction with its type and amount, but only the range of
    agencies and of dates of its group, which holds ``k`` cardholders or more.

    No group could be cut between two agencies or dates into two that hold as
    many. With fewer than ``k`` cardholders in all, nothing is released.
    """
    rows = typed.select("agency_code", F.unix_date("transaction_date").alias("day"), "cardholder_id", "transaction_type", "amount")
    rows = staged(rows, "released_rows")
    if rows.select("cardholder_id").distinct().limit(k).count() < k:
        rows = rows.limit(0)
    groups = release_groups(rows.select(*SIDES, "cardholder_id").distinct(), k)
    day = F.date_from_unix_date
    return rows.join(groups, [*SIDES]).select(
        "agency_from", "agency_to", day("day_from").alias("date_from"), day("day_to").alias("date_to"), "transaction_type", "amount"
    )
