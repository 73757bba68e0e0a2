"""People who are registered under several customer numbers.

Two customers are taken for one person if they share a birth date and a name, give or take two typing
errors. Names are not compared with all others of the same day: of a name cut into three pieces, two
errors leave one piece whole, moved by two characters at most. So names meet through equal pieces, and
each name has the same small number of them, however many people share a birth date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions import join_key
from velostar.operators import linked_groups

TYPING_ERRORS = 2
"""Characters that may be missing, added or replaced between two spellings of a name."""

NO_BIRTH_DATE = date(1900, 1, 1)
"""Entered where the birth date is not known."""


def known_names(crm_cust_info: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each `customer_id` with every `birth_date` and every full `name` it was ever registered with."""
    revisions = crm_cust_info.filter(F.col("cst_id").isNotNull()).withColumn("customer_id", F.col("cst_id").cast("long"))
    first, last = (F.lower(F.trim(c)) for c in ("cst_firstname", "cst_lastname"))
    names = revisions.filter((first != "") & (last != "")).select("customer_id", F.concat_ws(" ", first, last).alias("name")).distinct()
    born = demographics.filter(F.col("bdate") != F.lit(NO_BIRTH_DATE)).select(join_key("cid").alias("key"), F.col("bdate").alias("birth_date"))
    keys = revisions.select("customer_id", join_key("cst_key").alias("key")).distinct()
    return names.join(keys.join(born.distinct(), "key").select("customer_id", "birth_date").distinct(), "customer_id")


def _pieces(names: DataFrame, errors: int, moved: bool) -> DataFrame:
    """The pieces of each name, or with `moved` all places where those of a name no longer than it may lie in it."""
    lengths, moves = ("sequence(greatest(size - {0}, {0} + 1), size)", "sequence(-{0}, {0})") if moved else ("array(size)", "array(0)")
    cut = names.withColumn("size", F.length("name"))
    for column, values in (("length", lengths), ("nth", "sequence(0, {0})"), ("move", moves)):
        cut = cut.withColumn(column, F.explode(F.expr(values.format(errors))))
    start, end = (F.expr(f"(nth + {i}) * length div {errors + 1} + move") for i in (0, 1))
    cut = cut.withColumns({"start": start.cast("int"), "end": end.cast("int")}).filter("start >= 0 AND end <= size")
    return cut.select(*names.columns, "length", "nth", F.expr("substring(name, start + 1, end - start)").alias("piece")).distinct()


def matching_customers(names: DataFrame, errors: int = TYPING_ERRORS) -> DataFrame:
    """Links (`a`, `b`) that connect all customers with a common birth date and names at most `errors` edits apart.

    Customers with the very same name and date are linked to the first of them, which alone is compared further.
    Names of no more than `errors` characters match nothing else; a first and a last name always have more than two.
    """
    firsts = names.groupBy("birth_date", "name").agg(F.min("customer_id").alias("first"))
    same = names.join(firsts, ["birth_date", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    others = [F.col(c).alias(f"other_{c}") for c in ("name", "first")]
    meet = ["birth_date", "length", "nth", "piece"]
    near = _pieces(firsts, errors, True).join(_pieces(firsts, errors, False).select(*meet, *others), meet)
    near = near.filter("first <> other_first").select("name", "first", "other_name", "other_first").distinct()
    near = near.filter(F.levenshtein("name", "other_name", errors) >= 0)
    return same.unionByName(near.select(F.col("first").alias("a"), F.col("other_first").alias("b"))).filter("a <> b")


def customer_identity_groups(crm_cust_info: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers who share a person with others: the person's smallest number and how many numbers it has."""
    groups = linked_groups(matching_customers(known_names(crm_cust_info, demographics)))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), F.col("group_id").alias("person_id"), "group_size")
