"""People who registered more than once under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.components import connected_components
from basketlens.staging import staged

PHONE_DIGITS = 10
#: Single-character insertions, deletions and replacements between two spellings of a name.
SPELLING_EDITS = 2
#: Phones with more names than this compare only names that share most of their letters.
CROWDED_PHONE = 30


def _trimmed(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def contact_keys(customers: DataFrame) -> DataFrame:
    """Each registration's id with its comparable e-mail, phone and name, repeats left out.

    An e-mail needs text on both sides of an '@', a phone ten digits (its last ten
    count), and a name both of its parts. What falls short is NULL and links nobody.
    """
    email = _trimmed(F.col("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return customers.select(
        F.col("customer_id").alias("registration_id"),
        F.when(email.rlike("(?s).@."), email).alias("email"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
        _trimmed(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("named"),
    ).distinct()


def _shortened(name: Column) -> Column:
    """Hashes of the name and of all that is left of it without one or two characters.

    Two names at most two edits apart have one of these in common.
    """

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))

    def shorter(text: Column, start: Column) -> Column:
        # Nothing is left out at a place after the end, so the text itself is among them.
        return F.transform(F.sequence(start, F.length(text) + 1), lambda at: F.struct(at.alias("at"), without(text, at).alias("text")))

    twice = F.transform(
        shorter(name, F.lit(1)),
        lambda once: F.transform(shorter(once["text"], F.least(once["at"], F.length(once["text"]) + 1)), lambda rest: F.xxhash64(rest["text"])),
    )
    return F.array_distinct(F.flatten(twice))


def similar_names(named_phones: DataFrame) -> DataFrame:
    """Pairs of different names of one phone that are at most two edits apart.

    `named_phones` has distinct rows of phone, name and the number of the phone's
    `names`. A phone has few names as a rule, and all are compared. Some, such as a
    shop's own number, have very many. Their names first meet by what is left of
    them without two characters, so only likely pairs are compared.
    """
    few = named_phones.where(F.col("names").between(2, CROWDED_PHONE)).select("phone", "name")
    crowded = named_phones.where(F.col("names") > CROWDED_PHONE).select(
        "phone", "name", F.explode(_shortened(F.col("name"))).alias("rest")
    )

    def pairs(table: DataFrame, keys: list[str]) -> DataFrame:
        other = table.withColumnRenamed("name", "other_name")
        near = F.levenshtein("name", "other_name", SPELLING_EDITS) >= 0
        return table.join(other, keys).where((F.col("name") < F.col("other_name")) & near).select("phone", "name", "other_name")

    return pairs(few, ["phone"]).union(pairs(crowded, ["phone", "rest"]).distinct())


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """One row for each registration id: the person behind it and how many ids that person has.

    Two ids belong to one person if they share an e-mail, or a phone under names at
    most two edits apart, and so do ids linked through others. A person goes by the
    smallest of the ids. Ids that share a value are linked to the smallest one among
    them and not to each other, so a value shared by millions gives millions of links.
    """
    keys = staged(contact_keys(customers))
    by_email = keys.where("email IS NOT NULL").select("email", "registration_id")
    named = keys.where("phone IS NOT NULL AND named").select("phone", "name", "registration_id")
    first_by_email = by_email.groupBy("email").agg(F.min("registration_id").alias("first_id"))
    first_by_name = staged(named.groupBy("phone", "name").agg(F.min("registration_id").alias("first_id")))
    names = first_by_name.groupBy("phone").agg(F.count("*").alias("names"))
    similar = similar_names(first_by_name.join(names, "phone"))
    other = first_by_name.toDF("phone", "other_name", "other_id")
    links = (
        by_email.join(first_by_email, "email").select("registration_id", "first_id")
        .union(named.join(first_by_name, ["phone", "name"]).select("registration_id", "first_id"))
        .union(similar.join(first_by_name, ["phone", "name"]).join(other, ["phone", "other_name"]).select("first_id", "other_id"))
    )
    people = connected_components(links).toDF("registration_id", "person_id")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("registrations"))
    return (
        keys.select("registration_id").distinct()
        .join(people.join(sizes, "person_id"), "registration_id", "left")
        .select(
            "registration_id",
            F.coalesce("person_id", "registration_id").alias("person_id"),
            F.coalesce("registrations", F.lit(1)).cast("long").alias("registrations"),
        )
    )
