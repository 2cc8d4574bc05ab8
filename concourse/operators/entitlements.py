"""Access rights from a grant log, and audits of an access log against them.

The grant log is an ordered list of grants and revokes of privileges (to users or
roles) and of roles (to users). For any key the row with the highest ``seq`` among
those in force decides. Rights are turned into validity intervals per key:
``[from, to)`` during which the key is held. Intervals of a user's own rights and of
rights through a role (membership interval intersected with the role's interval)
are merged into disjoint intervals per key, so auditing an access is an equi-join on
the key plus a time-range condition that matches at most one interval, with no
aggregation afterwards. That makes the audit stateless and lets the same code audit
a stream. The interval tables grow with the grant log, not the access log, and are
broadcast only after a bounded size check.

These are reports over logs, not an access-control mechanism.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concourse.session import bounded_broadcast, checkpointed
from concourse.sources.schemas import AIRPORT_TABLES, PROCEDURES

FOREVER = "9999-12-31 00:00:00"


def _norm(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def privilege_events(grant_log: DataFrame) -> DataFrame:
    """Privilege grants/revokes: (holder, holder_is_role, privilege, object_name, seq, grant_time, action).

    Privilege and role names are trimmed and lower-cased; user names and objects
    are kept exactly.
    """
    rows = grant_log.where(F.col("role_name").isNull() & F.col("privilege").isNotNull())
    return rows.select(
        F.when(F.col("grantee_is_role"), _norm("grantee")).otherwise(F.col("grantee")).alias("holder"),
        F.col("grantee_is_role").alias("holder_is_role"),
        _norm("privilege").alias("privilege"), "object_name", "seq", "grant_time",
        _norm("action").alias("action"))


def role_events(grant_log: DataFrame) -> DataFrame:
    """Role grants/revokes to users: (user_name, role, seq, grant_time, action)."""
    rows = grant_log.where(F.col("role_name").isNotNull() & ~F.col("grantee_is_role"))
    return rows.select(F.col("grantee").alias("user_name"), _norm("role_name").alias("role"),
                       "seq", "grant_time", _norm("action").alias("action"))


def _final_held(events: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose highest-seq row is a grant."""
    return (events.groupBy(*key).agg(F.max(F.struct("seq", "action")).alias("last"))
            .where(F.col("last.action") == "grant").select(*key))


def effective_privileges(db: Mapping[str, DataFrame]) -> DataFrame:
    """(user_name, privilege, object_name) held now, directly or through one level of roles."""
    events = privilege_events(db["grant_log"])
    held = _final_held(events, ["holder", "holder_is_role", "privilege", "object_name"])
    direct = held.where(~F.col("holder_is_role")).select(
        F.col("holder").alias("user_name"), "privilege", "object_name")
    roles = _final_held(role_events(db["grant_log"]), ["user_name", "role"])
    role_rights = held.where(F.col("holder_is_role")).select(
        F.col("holder").alias("role"), "privilege", "object_name")
    via = roles.join(role_rights, "role").select("user_name", "privilege", "object_name")
    return direct.unionByName(via).distinct()


def held_intervals(events: DataFrame, key: list[str]) -> DataFrame:
    """(key..., valid_from, valid_to) during which the key is held.

    At each distinct event time the decider is the highest-seq row among all rows
    with an earlier or equal time, so rows whose seq order differs from time order
    are still decided by seq. ``valid_to`` is the next event time of the key.
    """
    upto = Window.partitionBy(*key).orderBy("grant_time").rangeBetween(Window.unboundedPreceding, 0)
    states = (events.withColumn("decider", F.max(F.struct("seq", "action")).over(upto))
              .select(*key, "grant_time", F.col("decider.action").alias("state")).distinct())
    nxt = Window.partitionBy(*key).orderBy("grant_time")
    return (states.withColumn("valid_to", F.coalesce(F.lead("grant_time").over(nxt),
                                                     F.lit(FOREVER).cast("timestamp_ntz")))
            .where(F.col("state") == "grant")
            .select(*key, F.col("grant_time").alias("valid_from"), "valid_to"))


def merge_intervals(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Union of possibly overlapping intervals per key, as disjoint intervals."""
    ordered = Window.partitionBy(*key).orderBy("valid_from", "valid_to")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    islands = (intervals.withColumn("reach", F.max("valid_to").over(before))
               .withColumn("starts", F.when(F.col("reach").isNull() | (F.col("valid_from") > F.col("reach")), 1)
                           .otherwise(0))
               .withColumn("island", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy(*key, "island")
            .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
            .drop("island"))


def user_right_intervals(db: Mapping[str, DataFrame]) -> DataFrame:
    """(user_name, privilege, object_name, valid_from, valid_to), direct or through a role."""
    events = privilege_events(db["grant_log"])
    key = ["holder", "holder_is_role", "privilege", "object_name"]
    rights = held_intervals(events, key)
    direct = rights.where(~F.col("holder_is_role")).select(
        F.col("holder").alias("user_name"), "privilege", "object_name", "valid_from", "valid_to")
    membership = held_intervals(role_events(db["grant_log"]), ["user_name", "role"]) \
        .withColumnRenamed("valid_from", "m_from").withColumnRenamed("valid_to", "m_to")
    role_rights = rights.where(F.col("holder_is_role")).select(
        F.col("holder").alias("role"), "privilege", "object_name", "valid_from", "valid_to")
    via = (membership.join(role_rights, "role")
           .select("user_name", "privilege", "object_name",
                   F.greatest("m_from", "valid_from").alias("valid_from"),
                   F.least("m_to", "valid_to").alias("valid_to"))
           .where(F.col("valid_from") < F.col("valid_to")))
    return direct.unionByName(via)


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def audit_intervals(db: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Disjoint intervals answering the two audit questions.

    ``specific``: (user_name, privilege, object_name, ...) when exactly that
    privilege on that object is allowed (a held right, or a privilege held on '*'
    applied to each airport table). ``any_privilege``: (user_name, object_name, ...)
    when every privilege on the object is allowed ('all' on it, 'all' on '*' for
    tables and procedures, 'execute' on a procedure).
    """
    rights = user_right_intervals(db)
    tables, procedures = list(AIRPORT_TABLES), list(PROCEDURES)
    span = ["valid_from", "valid_to"]
    specific = reduce(DataFrame.unionByName, [
        rights.where(F.col("privilege") != "all"),
        rights.where((F.col("privilege") != "all") & (F.col("object_name") == "*"))
        .select("user_name", "privilege", F.explode(_literal_array(tables)).alias("object_name"), *span),
    ])
    any_privilege = reduce(DataFrame.unionByName, [
        rights.where(F.col("privilege") == "all").select("user_name", "object_name", *span),
        rights.where((F.col("privilege") == "all") & (F.col("object_name") == "*"))
        .select("user_name", F.explode(_literal_array(tables + procedures)).alias("object_name"), *span),
        rights.where((F.col("privilege") == "execute") & F.col("object_name").isin(procedures))
        .select("user_name", "object_name", *span),
    ])
    return (merge_intervals(specific, ["user_name", "privilege", "object_name"]),
            merge_intervals(any_privilege, ["user_name", "object_name"]))


def _audited(db: Mapping[str, DataFrame], accesses: DataFrame | None = None) -> DataFrame:
    """All columns of the accesses, and ``allowed``."""
    accesses = db["access_log"] if accesses is None else accesses
    # Both interval tables are small and used twice (size check, then join): compute
    # each once and cut its lineage.
    specific, any_privilege = (checkpointed(t) for t in audit_intervals(db))
    s = bounded_broadcast(specific.select(F.col("user_name").alias("s_user"), F.col("privilege").alias("s_priv"),
                                          F.col("object_name").alias("s_obj"), F.col("valid_from").alias("s_from"),
                                          F.col("valid_to").alias("s_to")))
    a = bounded_broadcast(any_privilege.select(F.col("user_name").alias("a_user"), F.col("object_name").alias("a_obj"),
                                               F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to")))
    t = F.col("access_time")
    joined = (accesses
              .join(s, (F.col("user_name") == F.col("s_user")) & (_norm("privilege") == F.col("s_priv"))
                    & (F.col("object_name") == F.col("s_obj")) & (F.col("s_from") <= t) & (t < F.col("s_to")), "left")
              .join(a, (F.col("user_name") == F.col("a_user")) & (F.col("object_name") == F.col("a_obj"))
                    & (F.col("a_from") <= t) & (t < F.col("a_to")), "left"))
    return joined.select(*accesses.columns, (F.col("s_from").isNotNull() | F.col("a_from").isNotNull()).alias("allowed"))


def audit_access(db: Mapping[str, DataFrame], accesses: DataFrame | None = None) -> DataFrame:
    """Each access with ``allowed``: did the user hold the right at the access time?

    ``accesses`` defaults to the access log and may be a streaming frame; the
    interval tables are static and small.
    """
    return _audited(db, accesses).select("access_id", "user_name", "privilege", "object_name", "allowed")


def privilege_usage_review(db: Mapping[str, DataFrame]) -> DataFrame:
    """Every right held now, with how often and when last an allowed access made use of it.

    Allowed accesses are counted per user, privilege and object before they meet the rights,
    so the join reads distinct uses rather than the log. An access that several rights cover
    counts for each. Unused rights stay, with 0 uses.
    """
    tables, procedures = list(AIRPORT_TABLES), list(PROCEDURES)
    used = (_audited(db).where("allowed")
            .groupBy(F.col("user_name").alias("u"), _norm("privilege").alias("p"), F.col("object_name").alias("o"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("access_time").alias("latest")))
    right, on = F.col("privilege"), F.col("object_name")
    same = (right == F.col("p")) | (right == "all")
    covers = (((on == F.col("o")) & same) | ((on == "*") & F.col("o").isin(tables) & same)
              | (F.col("o").isin(procedures) & (((on == F.col("o")) & (right == "execute")) | ((on == "*") & (right == "all")))))
    return (effective_privileges(db).join(used, (F.col("user_name") == F.col("u")) & covers, "left")
            .groupBy("user_name", "privilege", "object_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("uses"), F.max("latest").alias("last_used")))


_EVENTS_SQL = """
p AS (SELECT seq, grant_time, lower(trim(action)) AS action, grantee_is_role,
             CASE WHEN grantee_is_role THEN lower(trim(grantee)) ELSE grantee END AS holder,
             lower(trim(privilege)) AS privilege, object_name
      FROM grant_log WHERE role_name IS NULL AND privilege IS NOT NULL),
r AS (SELECT seq, grant_time, lower(trim(action)) AS action, grantee AS user_name, lower(trim(role_name)) AS role
      FROM grant_log WHERE role_name IS NOT NULL AND NOT grantee_is_role)"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH {_EVENTS_SQL},
pf AS (SELECT holder, grantee_is_role, privilege, object_name FROM p
       GROUP BY holder, grantee_is_role, privilege, object_name HAVING arg_max(action, seq) = 'grant'),
rf AS (SELECT user_name, role FROM r GROUP BY user_name, role HAVING arg_max(action, seq) = 'grant')
SELECT holder AS user_name, privilege, object_name FROM pf WHERE NOT grantee_is_role
UNION
SELECT rf.user_name, pf.privilege, pf.object_name FROM rf JOIN pf ON pf.grantee_is_role AND pf.holder = rf.role
"""

_TABLES_SQL = ", ".join(f"'{t}'" for t in AIRPORT_TABLES)
_PROCEDURES_SQL = ", ".join(f"'{p}'" for p in PROCEDURES)

AUDIT_ACCESS_SQL = f"""
WITH {_EVENTS_SQL},
acc AS (SELECT access_id, access_time, user_name, lower(trim(privilege)) AS priv, object_name FROM access_log),
direct AS (
  SELECT a.access_id, p.privilege, p.object_name
  FROM acc a JOIN p ON NOT p.grantee_is_role AND p.holder = a.user_name AND p.grant_time <= a.access_time
  GROUP BY a.access_id, p.privilege, p.object_name HAVING arg_max(p.action, p.seq) = 'grant'),
roles AS (
  SELECT a.access_id, r.role FROM acc a JOIN r ON r.user_name = a.user_name AND r.grant_time <= a.access_time
  GROUP BY a.access_id, r.role HAVING arg_max(r.action, r.seq) = 'grant'),
via AS (
  SELECT ro.access_id, p.privilege, p.object_name
  FROM roles ro JOIN acc a ON a.access_id = ro.access_id
  JOIN p ON p.grantee_is_role AND p.holder = ro.role AND p.grant_time <= a.access_time
  GROUP BY ro.access_id, ro.role, p.privilege, p.object_name HAVING arg_max(p.action, p.seq) = 'grant'),
held AS (SELECT * FROM direct UNION SELECT * FROM via)
SELECT l.access_id, l.user_name, l.privilege, l.object_name,
  EXISTS (SELECT 1 FROM held h WHERE h.access_id = a.access_id AND (
      (h.object_name = a.object_name AND (h.privilege = a.priv OR h.privilege = 'all'))
   OR (a.object_name IN ({_TABLES_SQL}) AND h.object_name = '*' AND (h.privilege = a.priv OR h.privilege = 'all'))
   OR (a.object_name IN ({_PROCEDURES_SQL}) AND ((h.object_name = a.object_name AND h.privilege = 'execute')
                                              OR (h.object_name = '*' AND h.privilege = 'all'))))) AS allowed
FROM acc a JOIN access_log l ON l.access_id = a.access_id
"""

PRIVILEGE_USAGE_REVIEW_SQL = f"""
WITH uses AS (
  SELECT l.access_time, l.user_name, lower(trim(l.privilege)) AS priv, l.object_name
  FROM ({AUDIT_ACCESS_SQL}) a JOIN access_log l ON l.access_id = a.access_id WHERE a.allowed)
SELECT h.user_name, h.privilege, h.object_name, COUNT(u.user_name) AS uses, MAX(u.access_time) AS last_used
FROM ({EFFECTIVE_PRIVILEGES_SQL}) h LEFT JOIN uses u ON u.user_name = h.user_name AND (
      (h.object_name = u.object_name AND h.privilege IN (u.priv, 'all'))
   OR (u.object_name IN ({_TABLES_SQL}) AND h.object_name = '*' AND h.privilege IN (u.priv, 'all'))
   OR (u.object_name IN ({_PROCEDURES_SQL}) AND ((h.object_name = u.object_name AND h.privilege = 'execute')
                                              OR (h.object_name = '*' AND h.privilege = 'all'))))
GROUP BY h.user_name, h.privilege, h.object_name
"""
