"""Person records and JSON rosters: filters, names, de-duplication and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_object, json_type, member, strict_json, string_member
from ..functions.text import full_name

PERSON = ["fname", "mi", "lname", "pos", "tags"]


def names_with_position(people: DataFrame, pos: str = "president") -> DataFrame:
    """Full names of people whose position equals ``pos`` exactly."""
    return people.where(F.col("pos") == pos).select(full_name("fname", "lname").alias("full_name"))


def names_with_tag(people: DataFrame, tag: str = "stream") -> DataFrame:
    """Full names of people whose tag list holds ``tag`` as a whole element."""
    return people.where(F.coalesce(F.array_contains("tags", tag), F.lit(False))).select(
        full_name("fname", "lname").alias("full_name")
    )


def distinct_people(people: DataFrame) -> DataFrame:
    """One row per distinct record (nulls equal, tags as ordered lists) and its copy count."""
    return people.groupBy(*PERSON).agg(F.count(F.lit(1)).alias("copies"))


def people_by_position(people: DataFrame) -> DataFrame:
    """Whole records grouped under each position, sorted by fname, lname, mi, tags."""
    sort_key = F.struct("fname", "lname", "mi", "tags", "pos")
    grouped = people.groupBy("pos").agg(
        F.sort_array(F.collect_list(sort_key)).alias("_sorted"),
        F.count(F.lit(1)).alias("size"),
    )
    return grouped.select(
        "pos",
        F.transform("_sorted", lambda p: F.struct(
            p["fname"].alias("fname"), p["mi"].alias("mi"), p["lname"].alias("lname"),
            p["pos"].alias("pos"), p["tags"].alias("tags"),
        )).alias("people"),
        "size",
    )


def _string_array(v) -> F.Column:
    """A VARIANT that is an array whose elements are all strings, as array<string>."""
    t = json_type(v)
    arr = F.try_variant_get(v, "$", "array<string>")
    ok = (t == "ARRAY<STRING>") | (t == "ARRAY<VOID>")
    return F.when(ok & F.forall(arr, lambda x: x.isNotNull()), arr)


def roster_documents(docs: DataFrame) -> DataFrame:
    """Roster documents with ``qualifies`` (a JSON object whose people member is an array)."""
    v = strict_json("body")
    people = member(v, "$.people")
    ok = F.coalesce(is_object(v) & json_type(people).startswith("ARRAY"), F.lit(False))
    return docs.select("doc_id", "body", ok.alias("qualifies"))


def roster_people(docs: DataFrame) -> DataFrame:
    """One row per element of each qualifying document's people array."""
    qual = roster_documents(docs).where("qualifies").select("doc_id", "body")
    rows = qual.select("doc_id", F.posexplode(F.try_variant_get(member(strict_json("body"), "$.people"), "$", "array<variant>")).alias("position", "p"))
    obj = is_object("p")
    return rows.select(
        "doc_id",
        F.col("position").cast("int").alias("position"),
        F.when(obj, string_member("p", "$.fname")).alias("fname"),
        F.when(obj, string_member("p", "$.lname")).alias("lname"),
        F.when(obj, _string_array(member("p", "$.tags"))).alias("tags"),
    )


def roster_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that are not JSON objects with a people array."""
    return roster_documents(docs).where(~F.col("qualifies")).select("doc_id", "body")


def roster_names_with_tag(docs: DataFrame, tag: str = "stream") -> DataFrame:
    """Full names of roster people carrying ``tag`` as a whole element."""
    p = roster_people(docs)
    return p.where(F.coalesce(F.array_contains("tags", tag), F.lit(False))).select(
        "doc_id", "position", full_name("fname", "lname").alias("full_name")
    )
