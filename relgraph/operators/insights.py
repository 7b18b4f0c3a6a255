"""Analytics over the edge tables: data gaps, degrees, shared numbers and loan features.

Every report is a composition of aggregations and equi-joins.  Distinct
counts are computed as a distinct followed by a count, so each shuffle is
preceded by a partial aggregation and no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.names import BROKER_RELATION
from relgraph.functions.numbers import call_start_time, read_amount, read_integer
from relgraph.functions.phones import is_mobile
from relgraph.operators.calls import valid_calls
from relgraph.session import Workspace, stored

# A number in more address books than this is a hub; as many of the most listed as a long has bits are kept as bits.
HUB_USERS, HUB_BITS = 100, 63
# Tasks over which the users with one set of hubs are spread.
SPREAD = 64


def orders_without_registration(loan_order: DataFrame, register_info: DataFrame) -> DataFrame:
    """Orders whose user_id is NULL or matches no registered user: id, user_id, amount."""
    registered = register_info.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return loan_order.join(registered, "user_id", "left_anti").select("id", "user_id", "amount")


def users_multiple_mobiles(custinfo: DataFrame) -> DataFrame:
    """Users with two or more distinct registered mobiles, listed in ascending order."""
    pairs = custinfo.where(F.col("userid").isNotNull()).select("userid", "phone").distinct()
    return (pairs.groupBy("userid")
            .agg(F.count(F.lit(1)).alias("n_mobiles"), F.array_sort(F.collect_list("phone")).alias("mobiles"))
            .where(F.col("n_mobiles") >= 2))


def phone_links(contact: DataFrame, call: DataFrame) -> DataFrame:
    """(node, kind, other) for both ends of every contact and call edge.

    Each edge row yields its two ends through one ``inline`` of a two-element
    array, so each edge table is read once.  ``other`` may be NULL (a call
    from an unknown own number); such rows still show that ``node`` is an
    endpoint but count toward no degree.
    """
    def ends(df: DataFrame, a: str, b: str, out_kind: str, in_kind: str) -> DataFrame:
        def end(node: str, kind: str, other: str) -> F.Column:
            return F.struct(F.col(node).alias("node"), F.lit(kind).alias("kind"), F.col(other).alias("other"))
        return df.select(F.inline(F.array(end(a, out_kind, b), end(b, in_kind, a))))

    return (ends(contact, "phone", "contact_phone", "contact_out", "contact_in")
            .unionByName(ends(call, "phone", "other_mobile", "call_out", "call_in")))


def vertex_marks(phones: DataFrame, column: str = "phone") -> DataFrame:
    """Rows (node, 'vertex', NULL) that mark each phone of ``column`` as a vertex."""
    return phones.select(F.col(column).alias("node"), F.lit("vertex").alias("kind"),
                         F.lit(None).cast("string").alias("other"))


DEGREE_KINDS = ("contact_out", "contact_in", "call_out", "call_in")


def count_degrees(rows: DataFrame) -> DataFrame:
    """Per non-NULL node: distinct non-NULL others per kind, plus the number of vertex marks.

    Rows are deduplicated on (node, kind, other), which hashes on all three so
    a hub number does not gather in one task, and then counted per node with a
    partial aggregation before the last shuffle.
    """
    def count_kind(kind: str) -> F.Column:
        return F.count(F.when((F.col("kind") == kind) & F.col("other").isNotNull(), F.lit(1))).alias(kind)

    return (rows.where(F.col("node").isNotNull()).distinct().groupBy("node")
            .agg(F.count(F.when(F.col("kind") == "vertex", F.lit(1))).alias("vertex"),
                 *[count_kind(k) for k in DEGREE_KINDS]))


def phone_degree(vertex_phone: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """Per phone vertex: distinct numbers it lists, is listed by, calls and is called by.

    The four kinds of links are tagged and unioned with one mark per vertex,
    deduplicated once and counted in one aggregation, so phones without links
    get zeros and only vertex phones are reported.
    """
    rows = phone_links(contact, call).unionByName(vertex_marks(vertex_phone))
    return (count_degrees(rows).where(F.col("vertex") > 0)
            .select(F.col("node").alias("phone"), *DEGREE_KINDS))


def edge_phone_degree(custinfo: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """``phone_degree`` over the phone vertices of these same edges.

    The phone vertices are exactly the non-NULL endpoints of the registration,
    contact and call edges, so every node of the links is a vertex and only
    the registration phones need marks.  Each edge table is read once; the
    vertex table is never built, which spares a second computation of the
    call edges.
    """
    rows = phone_links(contact, call).unionByName(vertex_marks(custinfo))
    return count_degrees(rows).select(F.col("node").alias("phone"), *DEGREE_KINDS)


def user_phone_links(custinfo: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """Distinct (user, phone) links from registration, address-book ownership and calling."""
    return (custinfo.select(F.col("userid").alias("user_id"), "phone")
            .unionByName(contact.select("user_id", "phone"))
            .unionByName(call.select("user_id", "phone"))
            .where(F.col("user_id").isNotNull() & F.col("phone").isNotNull())
            .distinct())


def shared_phone_users(custinfo: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """Phones linked to two or more distinct users, with the sorted user ids."""
    links = user_phone_links(custinfo, contact, call)
    return (links.groupBy("phone")
            .agg(F.count(F.lit(1)).alias("n_users"), F.array_sort(F.collect_list("user_id")).alias("users"))
            .where(F.col("n_users") >= 2))


def user_relation_profile(contact: DataFrame) -> DataFrame:
    """Per owner: distinct contact numbers overall and per relation class 0-7.

    The first aggregation folds each (user, number) into a bit mask of its
    classes; the second counts numbers and mask bits per user.
    """
    per_number = (contact.groupBy("user_id", "contact_phone")
                  .agg(F.expr("bit_or(shiftleft(1, relation))").alias("mask")))
    rel = [F.sum(F.shiftright(F.col("mask"), k).bitwiseAND(F.lit(1))).cast("bigint").alias(f"rel_{k}")
           for k in range(8)]
    return per_number.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"), *rel)


def broker_contacts_per_user(contact: DataFrame) -> DataFrame:
    """Distinct relation-7 contact numbers per user, for users that have any."""
    return (contact.where(F.col("relation") == BROKER_RELATION)
            .select("user_id", "contact_phone").distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("broker_contacts")))


def broker_exposed_orders(loan_order: DataFrame, contact: DataFrame) -> DataFrame:
    """Orders of users whose address book holds broker or cash-out contacts."""
    brokers = broker_contacts_per_user(contact)
    return (loan_order.where(F.col("user_id").isNotNull())
            .join(brokers, "user_id")
            .select(F.col("id").alias("orderid"), F.col("user_id").alias("userid"),
                    read_amount("amount", 18).alias("amount"), "broker_contacts"))


def user_loan_features(vertex_userid: DataFrame, loan_order: DataFrame, custinfo: DataFrame,
                       contact: DataFrame, call: DataFrame) -> DataFrame:
    """One feature row per non-NULL graph user: orders, amount, phones, contacts, brokers and calls.

    Each source is reduced to one row per user; the reduced parts and one
    mark per graph user are unioned and combined by a single aggregation on
    the user id, which costs one shuffle where a chain of joins would shuffle
    both sides of every join.  ``vertex_userid`` may hold repeated users.
    """
    none = F.lit(None)
    features = {"orders": "bigint", "total_amount": "decimal(20,2)", "phones": "bigint", "contacts": "bigint",
                "broker_contacts": "bigint", "called": "bigint", "calls": "bigint"}

    def widen(df: DataFrame, is_user: bool = False) -> DataFrame:
        return df.select("userid", F.lit(is_user).alias("is_user"),
                         *[(F.col(c) if c in df.columns else none).cast(t).alias(c) for c, t in features.items()])

    users = vertex_userid.where(F.col("userid").isNotNull()).select("userid")
    orders = (loan_order.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("userid"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(read_amount("amount", 18)).cast("decimal(20,2)").alias("total_amount")))
    phones = (custinfo.select("userid", "phone").distinct()
              .groupBy("userid").agg(F.count(F.lit(1)).alias("phones")))
    book = (contact.groupBy(F.col("user_id").alias("userid"), "contact_phone")
            .agg(F.max((F.col("relation") == BROKER_RELATION).cast("int")).alias("is_broker"))
            .groupBy("userid")
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum("is_broker").cast("bigint").alias("broker_contacts")))
    calls = (call.groupBy(F.col("user_id").alias("userid"), "other_mobile")
             .agg(F.sum("total_cnt").alias("n"))
             .groupBy("userid")
             .agg(F.count(F.lit(1)).alias("called"), F.sum("n").cast("bigint").alias("calls")))
    rows = widen(users, is_user=True)
    for part in (orders, phones, book, calls):
        rows = rows.unionByName(widen(part))
    # Every part has at most one row per user, so max picks that row's value.
    combined = (rows.where(F.col("userid").isNotNull()).groupBy("userid")
                .agg(F.max("is_user").alias("is_user"), *[F.max(c).alias(c) for c in features]))
    zero = F.lit(0).cast("bigint")
    return combined.where(F.col("is_user")).select(
        "userid", F.coalesce("orders", zero).alias("orders"), "total_amount",
        F.coalesce("phones", zero).alias("phones"), F.coalesce("contacts", zero).alias("contacts"),
        F.coalesce("broker_contacts", zero).alias("broker_contacts"),
        F.coalesce("called", zero).alias("called"), F.coalesce("calls", zero).alias("calls"))


def user_city(register_info: DataFrame) -> DataFrame:
    """Each registered user's city: that of the row with the largest id, trimmed; empty is NULL."""
    latest = (register_info.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max(F.struct("id", "city")).alias("latest")))
    trimmed = F.regexp_replace(F.col("latest.city"), r"^[ \t]+|[ \t]+\z", "")
    return latest.select("user_id", F.when(trimmed == "", None).otherwise(trimmed).alias("city"))


def city_loan_summary(register_info: DataFrame, loan_order: DataFrame) -> DataFrame:
    """Loan volume per borrower registration city, the NULL city included."""
    cities = user_city(register_info)
    orders = loan_order.join(cities, "user_id", "left")
    return (orders.groupBy("city")
            .agg(F.countDistinct("user_id").alias("borrowers"), F.count(F.lit(1)).alias("orders"),
                 F.sum(read_amount("amount", 18)).cast("decimal(20,2)").alias("amount")))


def top_called_numbers(call: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` other numbers called by the most distinct users.

    Ordered by callers, then calls (both descending), then the number.  The
    limit runs as a per-partition top-k merged on the driver side of Spark's
    ``TakeOrderedAndProject``, so only ``top`` rows per partition move.
    """
    per_number = (call.groupBy("other_mobile", "user_id").agg(F.sum("total_cnt").alias("n"))
                  .groupBy("other_mobile")
                  .agg(F.count(F.lit(1)).alias("n_callers"), F.sum("n").cast("bigint").alias("total_calls")))
    order = [F.col("n_callers").desc(), F.col("total_calls").desc(), F.col("other_mobile").asc()]
    best = per_number.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "other_mobile", "n_callers", "total_calls")


def mutual_contacts(contact: DataFrame) -> DataFrame:
    """Unordered phone pairs that list each other, with the row count in each direction.

    One aggregation on the ordered pair (phone_a < phone_b) counts the rows of
    each direction, so the contact edges are read once and shuffled once.
    """
    a, b = F.col("phone"), F.col("contact_phone")
    forward = F.count(F.when(a < b, F.lit(1))).alias("n_ab")
    backward = F.count(F.when(a > b, F.lit(1))).alias("n_ba")
    return (contact.where(a.isNotNull() & b.isNotNull() & (a != b))
            .groupBy(F.least(a, b).alias("phone_a"), F.greatest(a, b).alias("phone_b"))
            .agg(forward, backward)
            .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0)))


def contact_call_overlap(call: DataFrame, contact: DataFrame) -> DataFrame:
    """Per calling user: numbers called, how many are in the user's own book, and the share."""
    called = call.select("user_id", "other_mobile").distinct()
    book = contact.select("user_id", F.col("contact_phone").alias("other_mobile"),
                          F.lit(1).alias("in_book")).distinct()
    return (called.join(book, ["user_id", "other_mobile"], "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("called"), F.count("in_book").alias("in_book"))
            .select("user_id", "called", "in_book",
                    (F.col("in_book") / F.col("called")).cast("double").alias("share")))


def users_sharing_contacts(contact: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of users a < b whose books share at least ``min_shared`` contact numbers.

    The most listed numbers, such as broker lines, would pair up all their
    users.  They become bits of one number per user instead, and two users'
    common ones are counted by comparing bits.  Users meet through the other
    numbers, or through bits alone where those suffice: then each distinct set
    of bits is compared once for all users who have it, and only pairs of the result are made.
    """
    with Workspace(contact.sparkSession, "shared-contacts") as space:
        return stored(_users_sharing_contacts(contact, min_shared, space), "shared-contacts")


def _users_sharing_contacts(contact: DataFrame, min_shared: int, space: Workspace) -> DataFrame:
    books = space.stored(contact.where(F.col("user_id").isNotNull() & F.col("contact_phone").isNotNull())
                         .select("user_id", "contact_phone").distinct(), "books")
    listed = books.groupBy("contact_phone").agg(F.count(F.lit(1)).alias("listed_by")).where(F.col("listed_by") > HUB_USERS)
    top = listed.orderBy(F.desc("listed_by"), "contact_phone").limit(HUB_BITS).collect()
    hubs = F.broadcast(contact.sparkSession.createDataFrame([(r["contact_phone"], 1 << i) for i, r in enumerate(top)],
                                                            "contact_phone string, bit long"))
    bits = space.stored(books.join(hubs, "contact_phone").groupBy("user_id").agg(F.bit_or("bit").alias("bits")), "bits")
    rare = books.join(hubs, "contact_phone", "left_anti")

    def common(one: str, other: str) -> Column:
        return F.bit_count(F.coalesce(one, F.lit(0)).bitwiseAND(F.coalesce(other, F.lit(0)))).cast("long")

    met = (rare.withColumnRenamed("user_id", "user_a").join(rare.withColumnRenamed("user_id", "user_b"), "contact_phone")
           .where(F.col("user_a") < F.col("user_b")).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n")))
    met = space.stored(met.join(bits.toDF("user_a", "bits_a"), "user_a", "left")
                       .join(bits.toDF("user_b", "bits_b"), "user_b", "left")
                       .select("user_a", "user_b", "n", common("bits_a", "bits_b").alias("hubs"))
                       .where(F.col("n") + F.col("hubs") >= min_shared), "met")
    # Pairs that hubs alone bring together.
    many = bits.where(F.bit_count("bits") >= min_shared)
    kinds = many.select("bits").distinct()
    alike = (kinds.toDF("bits_a").crossJoin(kinds.toDF("bits_b")).withColumn("shared", common("bits_a", "bits_b"))
             .where(F.col("shared") >= min_shared))
    # Users with the same bits are many; their pairs are spread over so many tasks.
    one = many.select(F.col("user_id").alias("user_a"), F.col("bits").alias("bits_a"),
                      F.pmod(F.xxhash64("user_id"), F.lit(SPREAD)).cast("int").alias("part"))
    other = (many.toDF("user_b", "bits_b").join(alike, "bits_b")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    by_hubs = (one.join(other, ["bits_a", "part"]).where(F.col("user_a") < F.col("user_b"))
               .join(met.where(F.col("hubs") >= min_shared), ["user_a", "user_b"], "left_anti"))
    return (met.select("user_a", "user_b", (F.col("n") + F.col("hubs")).alias("shared"))
            .unionByName(by_hubs.select("user_a", "user_b", "shared")))


def phone_first_seen(register_info: DataFrame, contact: DataFrame, calls: DataFrame) -> DataFrame:
    """When each phone vertex first appears: phone, first_seen (epoch seconds), first_source.

    Sightings are a registration of the number (its ``cre_dt``), an address
    book entry naming it as owner or contact (its ``createtime``) and a valid
    call from or to it (its start, read in the session time zone).  The
    phones are exactly the vertex phones, since each source is an edge table's
    endpoints.  first_source is registration, contact or call; on equal times
    the alphabetically first wins.  A phone whose sightings carry no readable
    time has NULL for both.  One partially aggregated minimum per phone and
    source, so a hub number seen millions of times never gathers in one task, and
    as plain numbers, so that sightings are hashed and not sorted.
    """
    def seen(df: DataFrame, phones: list[str], when: F.Column, source: str) -> DataFrame:
        # Every end of a row in one pass: one inline of a struct per phone column.
        ends = [F.struct(F.col(p).alias("phone"), when.alias("t"), F.lit(source).alias("source")) for p in phones]
        return df.select(F.inline(F.array(*ends)))

    regs = register_info.where(is_mobile("mobile"))
    rows = (seen(regs, ["mobile"], read_integer("cre_dt"), "registration")
            .unionByName(seen(contact, ["phone", "contact_phone"], read_integer("createtime"), "contact"))
            .unionByName(seen(valid_calls(calls), ["people_id", "other_mobile"],
                              F.unix_timestamp(call_start_time("call_start")), "call")))
    sources = ["call", "contact", "registration"]
    firsts = [F.min(F.when(F.col("source") == s, F.col("t").cast("bigint"))).alias(s) for s in sources]
    earliest = F.least(*sources)
    return (rows.where(F.col("phone").isNotNull()).groupBy("phone").agg(*firsts)
            .select("phone", earliest.alias("first_seen"),
                    F.coalesce(*[F.when(F.col(s) == earliest, F.lit(s)) for s in sources]).alias("first_source")))


def ring_summary(communities: DataFrame, links: DataFrame, broker_numbers: DataFrame,
                 loan_order: DataFrame) -> DataFrame:
    """Per phone community: phones, linked users, broker numbers, and those users' orders and amount.

    ``communities`` has phone, community and size; ``links`` has distinct
    (user_id, phone); ``broker_numbers`` has one column ``phone``.  A user
    linked to several phones of a community counts once there, and once in
    every community it reaches.  Orders are summed per user before the join,
    so each step is an aggregation over one key and a giant community is
    still aggregated partially in every task.
    """
    members = communities.select("phone", "community", "size")
    users = (links.join(members, "phone").select("community", "user_id").distinct())
    orders = (loan_order.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(read_amount("amount", 18)).alias("amount")))
    per_user = (users.join(orders, "user_id", "left").groupBy("community")
                .agg(F.count(F.lit(1)).alias("users"),
                     F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                     F.sum("amount").cast("decimal(20,2)").alias("loan_amount")))
    brokers = (broker_numbers.select("phone").distinct().join(members, "phone")
               .groupBy("community").agg(F.count(F.lit(1)).alias("broker_numbers")))
    sizes = members.select("community", F.col("size").alias("phones")).distinct()
    zero = F.lit(0).cast("bigint")
    return (sizes.join(per_user, "community", "left").join(brokers, "community", "left")
            .select("community", "phones", F.coalesce("users", zero).alias("users"),
                    F.coalesce("broker_numbers", zero).alias("broker_numbers"),
                    F.coalesce("orders", zero).alias("orders"), "loan_amount"))
