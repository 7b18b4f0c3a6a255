"""Contact-name cleaning and the keyword rules that classify a relationship.

Both are pure column expressions, so they run inside whole-stage code
generation next to the scan, with no Python on the data path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A note in ASCII parentheses: the shortest span from "(" to the next ")" on the
# same line.  Java's "." stops at these line terminators, so they are listed.
PARENTHESISED_NOTE = r"\([^\n\r\x{85}\x{2028}\x{2029}]*?\)"
# Characters deleted after the notes: everything except ASCII letters and digits
# and the CJK block U+2E80-U+9FFF, plus these characters inside that block:
# U+2F01, U+2F02 (radical look-alikes of | and \), U+3001 and U+3002 (、 。),
# U+3008-U+300B (〈 〉 《 》) and U+4E00 (一).
NAME_DROPPED_CHARACTERS = (
    r"[^a-zA-Z0-9\x{2E80}-\x{9FFF}]"
    r"|[\x{2F01}\x{2F02}\x{3001}\x{3002}\x{3008}-\x{300B}\x{4E00}]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_contact_name(c: str | Column) -> Column:
    """Name without ASCII-parenthesised notes and characters outside the kept set.

    NULL stays NULL.  Cleaning twice gives the same result as cleaning once.
    """
    without_notes = F.regexp_replace(_col(c), PARENTHESISED_NOTE, "")
    return F.regexp_replace(without_notes, NAME_DROPPED_CHARACTERS, "")


@dataclass(frozen=True)
class RelationRule:
    """One relation class: the name matches when any alternative matches.

    An alternative is a tuple of (pattern, must_match) conditions that must all
    hold; patterns are unanchored, case-sensitive regular expressions.
    """

    code: int
    meaning: str
    alternatives: tuple[tuple[tuple[str, bool], ...], ...]


def _any(pattern: str) -> tuple[tuple[str, bool], ...]:
    return ((pattern, True),)


# The keyword rules for contact names, in priority order: the first rule whose
# alternatives match decides the class, and a name matching none is class 0.
RELATION_RULES: tuple[RelationRule, ...] = (
    RelationRule(1, "partner or close family", (
        _any("宝贝|亲爱"),
        _any("^老?[爸妈爹娘]"),
        (("^(老婆|妻子|媳妇|老公|丈夫|儿子|女儿|老头子|老爷子|丈母娘|丈人|婆婆|内人|内子|太太|夫人|外子|爱人)", True),
         ("的", False)),
    )),
    RelationRule(2, "sibling or other relative", (
        _any("^[大小二三四五六七八九十]?[哥兄弟姐妹伯叔姑婶舅姨]"),
        _any("^[爷奶]"),
        _any("^老[大二三四五六七八九十]"),
    )),
    RelationRule(3, "business or formal title", (
        _any(r"先生|老板|老板娘|小姐|女士|总\z|经理\z"),
    )),
    RelationRule(4, "teacher", (_any("老师"),)),
    RelationRule(5, "classmate", (_any("同学"),)),
    RelationRule(6, "familiar acquaintance", (_any("^老"),)),
    RelationRule(7, "loan broker or cash-out service", (
        _any("提额|大额|高额|白户|黑户|额度|面签|信用|消费|金融|融资|款|借|POS|套现"),
        (("贷|中介", True), ("房", False)),
        (("办|刷|养", True), ("卡", True)),
        (("代", True), ("办", True)),
    )),
)
UNCLASSIFIED = 0
BROKER_RELATION = 7


def _rule_matches(name: Column, rule: RelationRule) -> Column:
    matched = F.lit(False)
    for alternative in rule.alternatives:
        cond = F.lit(True)
        for pattern, must in alternative:
            hit = name.rlike(pattern)
            cond = cond & (hit if must else ~hit)
        matched = matched | cond
    return matched


def classify_relation(clean_name: str | Column,
                      rules: tuple[RelationRule, ...] = RELATION_RULES) -> Column:
    """Integer class of the first rule the cleaned name matches; 0 when none does.

    The input must already be cleaned and non-NULL (see ``clean_contact_name``
    and ``default_contact_name``).
    """
    name = _col(clean_name)
    expr = None
    for rule in rules:
        cond = _rule_matches(name, rule)
        expr = F.when(cond, F.lit(rule.code)) if expr is None else expr.when(cond, F.lit(rule.code))
    if expr is None:
        return F.lit(UNCLASSIFIED)
    return expr.otherwise(F.lit(UNCLASSIFIED)).cast("int")
