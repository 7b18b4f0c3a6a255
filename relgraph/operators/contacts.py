"""Address-book operators: validation, cleaning, explosion and contact edges.

All of them are narrow transformations (filter, project, explode), so the
contact edge table is built without a shuffle, partition by partition, right
behind the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.names import classify_relation as relation_of
from relgraph.functions.names import clean_contact_name as cleaned_name
from relgraph.functions.numbers import read_integer
from relgraph.functions.phones import (
    clean_contact_phone,
    clean_owner_phones,
    contact_phone_is_valid,
    has_service_prefix,
    owner_list_is_valid,
)

CONTACT_COLUMNS = ["userid", "phones", "contact_name", "contact_phone", "createtime", "lastmodifytime"]
CONTACT_EDGE_COLUMNS = ["phone", "contact_phone", "user_id", "createtime", "lastmodifytime",
                        "contact_name", "relation"]


def normalize_owner_phones(contacts: DataFrame) -> DataFrame:
    """Adds ``phone``: the owner list without white space, +86, hyphens and an outer comma."""
    return contacts.withColumn("phone", clean_owner_phones("phones"))


def normalize_contact_phone(contacts: DataFrame) -> DataFrame:
    """Adds ``contact_phone_clean``: the contact number without white space, +86 and hyphens."""
    return contacts.withColumn("contact_phone_clean", clean_contact_phone("contact_phone"))


def cast_user_id(contacts: DataFrame) -> DataFrame:
    """Adds ``user_id``: the owner id text read as a 64-bit integer, junk becoming NULL."""
    return contacts.withColumn("user_id", read_integer("userid", "bigint"))


def clean_contact_name(contacts: DataFrame) -> DataFrame:
    """Adds ``clean_name``: the contact name without notes and dropped characters."""
    return contacts.withColumn("clean_name", cleaned_name("contact_name"))


def default_contact_name(contacts: DataFrame) -> DataFrame:
    """Replaces a NULL contact name with the empty string."""
    return contacts.withColumn("contact_name", F.coalesce(F.col("contact_name"), F.lit("")))


def classify_relation(contacts: DataFrame) -> DataFrame:
    """Adds ``clean_name`` (NULL becoming empty) and its ``relation`` class 0-7."""
    named = contacts.withColumn("clean_name", F.coalesce(cleaned_name("contact_name"), F.lit("")))
    return named.withColumn("relation", relation_of("clean_name"))


def explode_owner_phones(contacts: DataFrame) -> DataFrame:
    """One row per element of the cleaned owner list, in column ``phone``.

    Splitting keeps repeated and empty elements; a NULL list yields no rows.
    """
    return contacts.withColumn("phone", F.explode(F.split(clean_owner_phones("phones"), ",", -1)))


def filter_phone_list(contacts: DataFrame) -> DataFrame:
    """Keeps rows whose owner list is entirely mobiles after light cleaning (hyphens stay)."""
    return contacts.where(owner_list_is_valid("phones"))


def filter_contact_phone(contacts: DataFrame) -> DataFrame:
    """Keeps rows whose contact number is a mobile once white space and +86 are gone."""
    return contacts.where(contact_phone_is_valid("contact_phone"))


def filter_required_keys(contacts: DataFrame) -> DataFrame:
    """Keeps rows with an owner list, a contact number and a readable user id (added as ``user_id``)."""
    with_id = cast_user_id(contacts)
    return with_id.where(F.col("phones").isNotNull() & F.col("contact_phone").isNotNull()
                         & F.col("user_id").isNotNull())


def filter_self_contacts(contacts: DataFrame) -> DataFrame:
    """One row per owner element that differs from the cleaned contact number.

    Adds ``phone`` (the element) and ``contact_phone_clean``.
    """
    exploded = normalize_contact_phone(explode_owner_phones(contacts))
    return exploded.where(F.col("phone") != F.col("contact_phone_clean"))


def accepted_contacts(contacts: DataFrame) -> DataFrame:
    """Rows that pass the raw-value checks an address-book row needs to yield edges."""
    return contacts.where(
        F.col("phones").isNotNull() & F.col("contact_phone").isNotNull()
        & ~has_service_prefix("phones") & ~has_service_prefix("contact_phone")
        & owner_list_is_valid("phones") & contact_phone_is_valid("contact_phone")
    )


def edge_contact(contacts: DataFrame) -> DataFrame:
    """Address-book edges from each owner phone to the listed contact.

    Columns: phone, contact_phone, user_id, createtime, lastmodifytime,
    contact_name (cleaned, never NULL) and relation (0-7).  Validation runs on
    the raw values with hyphens left in, so hyphenated numbers never pass; the
    owner list is then cleaned and exploded with repeats kept, and rows with an
    unreadable user id or a self-listing are dropped.
    """
    accepted = accepted_contacts(contacts)
    edges = accepted.select(
        F.explode(F.split(clean_owner_phones("phones"), ",", -1)).alias("phone"),
        clean_contact_phone("contact_phone").alias("contact_phone"),
        read_integer("userid", "bigint").alias("user_id"),
        "createtime",
        "lastmodifytime",
        F.coalesce(cleaned_name("contact_name"), F.lit("")).alias("contact_name"),
    ).where(F.col("user_id").isNotNull() & (F.col("phone") != F.col("contact_phone")))
    return edges.select(*CONTACT_EDGE_COLUMNS[:-1], relation_of("contact_name").alias("relation"))


# Reasons a row yields no contact edge, in the order they are tested.
QUARANTINE_REASONS = ("missing_phones", "missing_contact_phone", "service_prefix", "bad_phones",
                      "bad_contact_phone", "bad_userid", "self_only")


def quarantine_contacts(contacts: DataFrame) -> DataFrame:
    """Rows that yield no contact edge, each with the first reason it fails.

    Together with the rows that do yield edges they make up the input exactly.
    Whether every owner element equals the contact is decided per row with
    higher-order array functions, so no shuffle is needed.
    """
    elements = F.split(clean_owner_phones("phones"), ",", -1)
    contact = clean_contact_phone("contact_phone")
    self_only = F.forall(elements, lambda e: e == contact)
    reason = (
        F.when(F.col("phones").isNull(), "missing_phones")
        .when(F.col("contact_phone").isNull(), "missing_contact_phone")
        .when(has_service_prefix("phones") | has_service_prefix("contact_phone"), "service_prefix")
        .when(~owner_list_is_valid("phones"), "bad_phones")
        .when(~contact_phone_is_valid("contact_phone"), "bad_contact_phone")
        .when(read_integer("userid", "bigint").isNull(), "bad_userid")
        .when(self_only, "self_only")
    )
    return contacts.select(*CONTACT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
