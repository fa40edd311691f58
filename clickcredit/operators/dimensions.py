"""The user dimension: snapshot plus change feed, current and as of a time.

The account snapshot is the state at the start of the span; the change feed
records creates (``c``), updates (``u``: NULL new values leave a field alone)
and deletes (``d``), ordered per user by ``change_seq``.  A replayed change
(same ``change_seq``) applies once.  An update of an absent user does nothing.

The current table is an aggregate per user (the last create or delete, then
the last name since it), joined back so that a user with a very long feed
stays splittable.  The name a user had at a given time comes from two
backward as-of lookups (``operators.asof``) over the feed ordered by
(changed_at, change_seq), assuming that for one user a later change never
carries an earlier commit time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.operators.asof import next_at_or_after

_FIRST = -(2 ** 63)  # orders the snapshot before every change of a user


def change_events(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows as creates before any change, then the de-replayed feed."""
    snap = users.select(
        "id", F.lit(_FIRST).cast("long").alias("change_seq"), F.lit("c").alias("op"),
        "username", F.lit(None).cast("timestamp").alias("changed_at"))
    feed = (changes.select("id", "change_seq", "op", "username", "changed_at")
            .dropDuplicates(["id", "change_seq"]))
    return snap.unionByName(feed)


def current_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users present after the whole feed: id, username, last_change_at.

    ``last_change_at`` is the time of the last change applied to the user,
    NULL when the snapshot row was never changed.
    """
    ev = change_events(users, changes)
    resets = F.col("op").isin("c", "d")
    # The last create or delete per user is an aggregate (partially combined
    # before the shuffle); joining it back keeps a user with a very long feed
    # splittable by adaptive skew handling, which a per-user window is not.
    last_reset = ev.groupBy("id").agg(F.max(F.when(resets, F.col("change_seq"))).alias("_reset"))
    live = ev.join(last_reset, "id").where(F.col("change_seq") >= F.col("_reset"))
    names = F.col("op").isin("c") | ((F.col("op") == "u") & F.col("username").isNotNull())
    state = live.groupBy("id").agg(
        F.max_by("op", F.when(resets, F.col("change_seq"))).alias("_reset_op"),
        F.max_by("username", F.when(names, F.col("change_seq"))).alias("username"),
        F.max_by("changed_at", "change_seq").alias("last_change_at"))
    return state.where(F.col("_reset_op") == "c").select("id", "username", "last_change_at")


def name_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Each name a user had and when: ``id``, ``username``, ``valid_from``, ``valid_to``.

    One row per unbroken stretch of time with one and the same name.  A name that
    holds since the snapshot has no ``valid_from``, one that still holds no
    ``valid_to``.  What a user is at a time follows from the changes committed
    by then, applied in the order of the feed, whatever order they were committed
    in.  Changes of the password alone are dropped before anything is sorted.
    """
    naming = (F.col("op") == "c") | ((F.col("op") == "u") & F.col("username").isNotNull())
    resets = F.col("op").isin("c", "d")
    feed = change_events(users, changes).where(naming | resets)
    so_far = Window.partitionBy("id").orderBy(F.asc_nulls_first("changed_at"), "change_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = feed.select(
        "id", "changed_at", "change_seq",
        F.max(F.when(resets, F.struct("change_seq", "op"))).over(so_far).alias("_reset"),
        F.max(F.when(naming, F.struct("change_seq", "username"))).over(so_far).alias("_name"))
    present = F.coalesce(F.col("_reset.op") == "c", F.lit(False))
    state = F.when(present, F.struct(F.col("_name.username").alias("username")))
    # Of several changes at one moment only the outcome lasts.
    states = latest.groupBy("id", "changed_at").agg(F.max_by(F.struct(state.alias("now")), "change_seq")["now"].alias("now"))
    user = Window.partitionBy("id").orderBy(F.asc_nulls_first("changed_at"))
    turns = states.withColumn("_before", F.lag("now").over(user)).where(~F.col("now").eqNullSafe(F.col("_before")))
    spans = turns.withColumn("valid_to", F.lead("changed_at").over(user)).where(F.col("now").isNotNull())
    return spans.select("id", "now.username", F.col("changed_at").alias("valid_from"), "valid_to")


def name_at_arrival(events: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``user_name`` as it was when each event arrived; drop events whose user was absent then.

    ``names`` is a :func:`name_history`.  A plain join, so ``events`` may be a stream.
    """
    then = F.col("arrival_time")
    valid = ((F.col("user_id") == F.col("_id")) & F.coalesce(F.col("valid_from") <= then, F.lit(True))
             & F.coalesce(then < F.col("valid_to"), F.lit(True)))
    names = names.select(F.col("id").alias("_id"), F.col("username").alias("user_name"), "valid_from", "valid_to")
    return events.join(names, valid).drop("_id", "valid_from", "valid_to")


def deleted_accounts(users: DataFrame, changes: DataFrame) -> DataFrame:
    """``user_id`` of accounts that the feed deletes and does not create again."""
    gone = changes.where((F.col("op") == "d") & F.col("id").isNotNull()).select("id").distinct()
    return gone.join(current_users(users, changes), "id", "left_anti").withColumnRenamed("id", "user_id")


PERSONAL_COLUMNS = ("user_agent", "ip_address", "shipping_address", "billing_address")


def erase_accounts(events: DataFrame, deleted: DataFrame) -> DataFrame:
    """Events with the user id and personal columns of deleted accounts set to NULL, marked by ``erased``.

    Rows and all other values stay, so the events still count in reports.  Events
    that were cleaned before keep their mark.
    """
    hit = F.col("_gone").isNotNull()
    personal = {"user_id", *PERSONAL_COLUMNS}
    before = F.coalesce("erased", F.lit(False)) if "erased" in events.columns else F.lit(False)
    joined = events.join(deleted.select(F.col("user_id").alias("_gone")), F.col("user_id") == F.col("_gone"), "left")
    return joined.select(
        *[F.when(~hit, F.col(c)).alias(c) if c in personal else F.col(c) for c in events.columns if c != "erased"],
        (hit | before).alias("erased"))


def created_after(changes: DataFrame) -> DataFrame:
    """Per user id, the latest create in the feed (``_created_at``)."""
    return (changes.where(F.col("op") == "c")
            .groupBy(F.col("id").alias("user_id"))
            .agg(F.max("changed_at").alias("_created_at")))


def load_checked(rows: DataFrame, key: str, not_null: list[str], max_chars: dict[str, int]) -> DataFrame:
    """Add ``reasons`` (array of broken rules, empty when the row may be loaded).

    Rules: the key occurs once (a repeated key loads neither row), required
    columns are not NULL, text fits its character limit (code points).
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    checked = rows.join(per_key, key, "left")
    reasons = [F.when(F.col(key).isNull(), F.lit(f"null_{key}")),
               F.when(F.col("_n") > 1, F.lit(f"repeated_{key}"))]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in not_null]
    reasons += [F.when(F.char_length(c) > n, F.lit(f"long_{c}")) for c, n in max_chars.items()]
    return checked.withColumn("reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull())).drop("_n")


_FOREVER = 2 ** 62  # sorts the snapshot after every real change in a backward lookup


def names_at(events: DataFrame, users: DataFrame, changes: DataFrame,
             user_col: str = "user_id", time_col: str = "arrival_time") -> DataFrame:
    """Attach ``user_name`` valid at ``time_col``; drop events whose user is absent then.

    Two backward as-of lookups per event, on the change feed ordered by
    (changed_at, change_seq): the latest create or delete decides whether the
    user exists, the latest naming change (a create, or an update carrying a
    new name) gives the name.  The snapshot counts as a create before every
    change.  No per-user window is needed, so a user with a very long feed is
    split across tasks like any hot key.
    """
    feed = changes.select("id", "change_seq", "op", "username", "changed_at").dropDuplicates(
        ["id", "change_seq"])
    back = -F.unix_micros("changed_at")
    snap = users.select(F.col("id").alias(user_col), F.lit(_FOREVER).cast("long").alias("_t"),
                        F.lit(-(2 ** 62)).cast("long").alias("_neg_seq"))
    resets = (feed.where(F.col("op").isin("c", "d"))
              .select(F.col("id").alias(user_col), back.alias("_t"),
                      (-F.col("change_seq")).alias("_neg_seq"), F.col("op").alias("_reset_op"))
              .unionByName(snap.withColumn("_reset_op", F.lit("c"))))
    names = (feed.where((F.col("op") == "c") | ((F.col("op") == "u") & F.col("username").isNotNull()))
             .select(F.col("id").alias(user_col), back.alias("_t"),
                     (-F.col("change_seq")).alias("_neg_seq2"), F.col("username").alias("user_name"))
             .unionByName(users.select(F.col("id").alias(user_col), F.lit(_FOREVER).cast("long").alias("_t"),
                                       F.lit(-(2 ** 62)).cast("long").alias("_neg_seq2"),
                                       F.col("username").alias("user_name"))))
    probes = events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull()).withColumn(
        "_t", -F.unix_micros(time_col))
    with_reset = next_at_or_after(probes, resets, [user_col], ["_neg_seq"]).drop("_target_t", "_neg_seq")
    with_name = next_at_or_after(with_reset, names, [user_col], ["_neg_seq2"])
    return with_name.where(F.col("_reset_op") == "c").drop("_t", "_target_t", "_neg_seq2", "_reset_op")
