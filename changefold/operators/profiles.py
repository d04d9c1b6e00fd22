"""Person profiles joined from current persons, addresses, companies and person-company links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class People:
    """The current rows of the four tables, or the keys of their changed rows."""

    persons: DataFrame
    addresses: DataFrame
    companies: DataFrame
    links: DataFrame


def person_profiles(now: People, only: DataFrame | None = None) -> DataFrame:
    """``id, name, email, addresses, companies`` per current person.

    ``addresses`` counts the person's addresses, ``companies`` the distinct
    current companies linked to it.  ``only`` (one column ``key``) limits the
    work to those persons.  Counts are made per person before they are joined.
    """

    def chosen(rows: DataFrame, person: str) -> DataFrame:
        return rows if only is None else rows.join(only.select(F.col("key").alias(person)), person, "left_semi")

    homes = chosen(now.addresses, "person_id").groupBy("person_id").agg(F.count("*").alias("addresses"))
    links = chosen(now.links, "person_id").select("person_id", "company_id").distinct()
    employers = links.join(now.companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    employers = employers.groupBy("person_id").agg(F.count("*").alias("companies"))
    persons = chosen(now.persons, "id").select("id", "name", "email")
    return (
        persons.join(homes.withColumnRenamed("person_id", "id"), "id", "left")
        .join(employers.withColumnRenamed("person_id", "id"), "id", "left")
        .select("id", "name", "email", F.coalesce("addresses", F.lit(0)).alias("addresses"), F.coalesce("companies", F.lit(0)).alias("companies"))
    )


def persons_behind(now: People, changed: People) -> DataFrame:
    """Persons whose profile the ``changed`` keys (one column ``key`` each) can alter, given the rows in ``now``.

    Call it with the rows before and after a change: an address that moves to
    another person alters both.
    """

    def owners(rows: DataFrame, keys: DataFrame, column: str = "id") -> DataFrame:
        return rows.join(keys.select(F.col("key").alias(column)), column, "left_semi").select(F.col("person_id").alias("key"))

    found = (
        changed.persons.select("key")
        .unionByName(owners(now.addresses, changed.addresses))
        .unionByName(owners(now.links, changed.links))
        .unionByName(owners(now.links, changed.companies, "company_id"))
    )
    return found.where(F.col("key").isNotNull()).distinct()
