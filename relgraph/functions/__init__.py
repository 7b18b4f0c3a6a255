"""Column expressions: phone checks, number readers and contact-name rules."""

from relgraph.functions.names import (
    BROKER_RELATION,
    RELATION_RULES,
    RelationRule,
    classify_relation,
    clean_contact_name,
)
from relgraph.functions.numbers import read_amount, read_decimal_number, read_integer, year_month
from relgraph.functions.phones import (
    clean_contact_phone,
    clean_owner_phones,
    contact_phone_is_valid,
    has_service_prefix,
    is_mobile,
    owner_list_is_valid,
)

__all__ = [
    "BROKER_RELATION",
    "RELATION_RULES",
    "RelationRule",
    "classify_relation",
    "clean_contact_name",
    "clean_contact_phone",
    "clean_owner_phones",
    "contact_phone_is_valid",
    "has_service_prefix",
    "is_mobile",
    "owner_list_is_valid",
    "read_amount",
    "read_decimal_number",
    "read_integer",
    "year_month",
]
