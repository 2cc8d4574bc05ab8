"""Operational reports: headcounts, capacity, activity, schedule volume and anomalies.

All are grouped aggregates with map-side partial aggregation. Passenger volumes are
always taken from per-flight booking counts (see ``counters``) rather than from
passenger rows joined to departures, so no report shuffles passenger rows by a
skewed departure, terminal or airline key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concourse.operators.counters import bookings_per_departure, bookings_per_flight, passengers_per_departure
from concourse.functions.parse import strict_timestamp
from concourse.session import bounded_broadcast

DEPARTURE_COLUMNS = ["general_flight_num", "next_destination", "terminal_number", "gate_number",
                     "boarding_time_start", "boarding_time_end", "take_off_time"]


def total_gates(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row: sum of number_of_gates (NULL when no terminal has a gate count)."""
    return db["terminal"].agg(F.sum("number_of_gates").cast("long").alias("total_gates_in_airport"))


def staff_per_job(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["staff"].groupBy("job_type").agg(F.count(F.lit(1)).alias("people_in_department"))


def staff_per_terminal(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["staff_terminal"].groupBy("terminal_number").agg(F.count(F.lit(1)).alias("people_in_terminal"))


def terminals_per_employee(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["staff_terminal"].groupBy("employee_id").agg(F.count(F.lit(1)).alias("num_of_terminals_worked"))


def passenger_count(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["customers"].agg(F.count(F.lit(1)).alias("passenger_count"))


def hangars_per_airline(db: Mapping[str, DataFrame]) -> DataFrame:
    """Hangars per airline code as recorded on the hangars (NULL = unleased)."""
    return db["hangars"].groupBy("airline_name_abbr").agg(F.count(F.lit(1)).alias("number_of_hangars_leased"))


def flights_per_departure(db: Mapping[str, DataFrame]) -> DataFrame:
    return (db["flight_details"].groupBy("general_flight_num")
            .agg(F.count("primary_flight_num").alias("flight_count")))


def earliest_departures(db: Mapping[str, DataFrame], k: int = 2) -> DataFrame:
    """The k earliest take-offs (NULL first, then departure number) with passenger counts.

    The top k is taken first (a bounded sort per partition), and only those k
    departures' flights are used to count passengers.
    """
    order = [F.col("take_off_time").asc_nulls_first(), F.col("general_flight_num").asc()]
    top = db["secondary_flight_details"].orderBy(*order).limit(k)
    # k rows: bounded by the parameter itself.
    top_b = F.broadcast(top.select("general_flight_num"))
    flights = db["flight_details"].select("primary_flight_num", "general_flight_num") \
        .join(top_b, "general_flight_num", "left_semi")
    counts = bookings_per_departure(flights, db["customers"].join(
        bounded_broadcast(flights.select("primary_flight_num")), "primary_flight_num", "left_semi"))
    return (top.join(counts, "general_flight_num", "left")
            .select(*DEPARTURE_COLUMNS,
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("customers_in_airport"))
            .orderBy(*order))


def terminal_capacity_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per terminal: gates, lounges, staff assignments, distinct staff, departures, passengers."""
    lounges = db["lounges"].groupBy("terminal_number").agg(F.count(F.lit(1)).alias("lounges"))
    staff = (db["staff_terminal"].groupBy("terminal_number")
             .agg(F.count(F.lit(1)).alias("staff_assignments"),
                  F.count_distinct("employee_id").alias("distinct_staff")))
    per_dep = passengers_per_departure(db)
    departures = (db["secondary_flight_details"].select("general_flight_num", "terminal_number")
                  .join(per_dep, "general_flight_num", "left")
                  .groupBy("terminal_number")
                  .agg(F.count(F.lit(1)).alias("departures"),
                       F.sum("customers_in_airport").alias("passengers")))
    terminals = db["terminal"]
    out = terminals
    for part in (lounges, staff, departures):
        out = out.join(part, "terminal_number", "left")
    counts = ("lounges", "staff_assignments", "distinct_staff", "departures", "passengers")
    return out.select("terminal_number", "terminal_type", "number_of_gates",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def airline_activity_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per airline code: flights, distinct departures, passengers booked, hangars."""
    flights = db["flight_details"].where(F.col("airline_name_abbr").isNotNull())
    per_flight = bookings_per_flight(db["customers"])
    flight_stats = (flights.join(per_flight, "primary_flight_num", "left")
                    .groupBy(F.col("airline_name_abbr").alias("name_abbr"))
                    .agg(F.count(F.lit(1)).alias("flights"),
                         F.count_distinct("general_flight_num").alias("departures"),
                         F.sum("n").alias("passengers")))
    hangars = (db["hangars"].where(F.col("airline_name_abbr").isNotNull())
               .groupBy(F.col("airline_name_abbr").alias("name_abbr"))
               .agg(F.count(F.lit(1)).alias("hangars")))
    codes = db["airline"].where(F.col("name_abbr").isNotNull()).select("name_abbr").distinct()
    out = codes.join(flight_stats, "name_abbr", "left").join(hangars, "name_abbr", "left")
    return out.select("name_abbr", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("flights", "departures", "passengers", "hangars")])


def staff_coverage_matrix(db: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct staff per (terminal_number, job_type) among known employees.

    Both sides are made distinct first, so each (employee, terminal, job) occurs once
    and a plain count per group is the number of distinct employees.
    """
    assignments = db["staff_terminal"].select("employee_id", "terminal_number").distinct()
    jobs = db["staff"].select("employee_id", "job_type").distinct()
    return (assignments.join(jobs, "employee_id")
            .groupBy("terminal_number", "job_type")
            .agg(F.count(F.lit(1)).alias("distinct_staff")))


def lounge_demand(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per lounge: passengers whose departure leaves from the lounge's terminal."""
    per_terminal = (db["secondary_flight_details"].select("general_flight_num", "terminal_number")
                    .where(F.col("terminal_number").isNotNull())
                    .join(passengers_per_departure(db), "general_flight_num")
                    .groupBy("terminal_number").agg(F.sum("customers_in_airport").alias("passengers")))
    return (db["lounges"].join(per_terminal, "terminal_number", "left")
            .select("lounge_id", "lounge_name", "terminal_number",
                    F.coalesce(F.col("passengers"), F.lit(0)).cast("long").alias("passengers")))


def departures_per_day(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per take-off date: departures, their flight numbers and booked passengers."""
    departures = (db["secondary_flight_details"].where(F.col("take_off_time").isNotNull())
                  .select("general_flight_num", F.to_date("take_off_time").alias("take_off_date")))
    per_dep_flights = (db["flight_details"].where(F.col("general_flight_num").isNotNull())
                       .join(bookings_per_flight(db["customers"]), "primary_flight_num", "left")
                       .groupBy("general_flight_num")
                       .agg(F.count(F.lit(1)).alias("flights"), F.sum("n").alias("passengers")))
    return (departures.join(per_dep_flights, "general_flight_num", "left")
            .groupBy("take_off_date")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("flights"),
                 F.coalesce(F.sum("passengers"), F.lit(0)).cast("long").alias("passengers")))


def unassigned_staff(db: Mapping[str, DataFrame]) -> DataFrame:
    """Staff rows whose employee_id has no assignment row at all."""
    assigned = db["staff_terminal"].select("employee_id").where(F.col("employee_id").isNotNull())
    return (db["staff"].join(assigned, "employee_id", "left_anti")
            .select("employee_id", "employee_name", "job_type"))


def deletable_airlines(db: Mapping[str, DataFrame]) -> DataFrame:
    """Airline codes that no flight and no hangar refers to (binary matching)."""
    codes = db["airline"].where(F.col("name_abbr").isNotNull()).select("name_abbr").distinct()
    used = (db["flight_details"].select(F.col("airline_name_abbr").alias("name_abbr"))
            .unionByName(db["hangars"].select(F.col("airline_name_abbr").alias("name_abbr")))
            .where(F.col("name_abbr").isNotNull()))
    return codes.join(used, "name_abbr", "left_anti")


def boarding_window_anomalies(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per departure and inconsistency of its boarding window (no shuffle)."""
    d = db["secondary_flight_details"]
    start, end, take_off = F.col("boarding_time_start"), F.col("boarding_time_end"), F.col("take_off_time")
    checks = F.array(
        F.when(end < start, F.lit("ends_before_start")),
        F.when(start > take_off, F.lit("starts_after_take_off")),
        F.when(end > take_off, F.lit("ends_after_take_off")),
    )
    return (d.select("general_flight_num", F.explode(F.array_compact(checks)).alias("anomaly"),
                     "boarding_time_start", "boarding_time_end", "take_off_time"))


def terminal_occupancy_by_hour(db: Mapping[str, DataFrame]) -> DataFrame:
    """Passengers who enter, take off and are present in each terminal, by clock hour.

    A passenger is present from entry until take-off; rows without either time, or that
    enter later, do not count. Entries and take-offs are summed per hour first, so the
    running total reads one row for each terminal and hour.
    """
    departures = (db["secondary_flight_details"]
                  .where(F.col("terminal_number").isNotNull() & F.col("take_off_time").isNotNull())
                  .select("general_flight_num", "terminal_number", "take_off_time"))
    flights = (db["flight_details"].select("primary_flight_num", "general_flight_num")
               .join(departures, "general_flight_num").drop("general_flight_num"))
    stays = (db["customers"].select("primary_flight_num", strict_timestamp("date_time_entry").alias("entry"))
             .join(flights, "primary_flight_num").where(F.col("entry") < F.col("take_off_time")))

    def event(ts: str, entered: int) -> F.Column:
        within = F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))
        return F.struct((F.col(ts) - within).alias("hour_start"), F.lit(entered).alias("entered"),
                        F.lit(1 - entered).alias("departed"))

    events = stays.select("terminal_number", F.inline(F.array(event("entry", 1), event("take_off_time", 0))))
    hours = events.groupBy("terminal_number", "hour_start").agg(F.sum("entered").alias("entered"),
                                                                F.sum("departed").alias("departed"))
    so_far = Window.partitionBy("terminal_number").orderBy("hour_start")
    return hours.withColumn("present", F.sum(F.col("entered") - F.col("departed")).over(so_far))


TOTAL_GATES_SQL = "SELECT CAST(SUM(number_of_gates) AS BIGINT) AS total_gates_in_airport FROM terminal"
STAFF_PER_JOB_SQL = "SELECT job_type, COUNT(*) AS people_in_department FROM staff GROUP BY job_type"
STAFF_PER_TERMINAL_SQL = ("SELECT terminal_number, COUNT(*) AS people_in_terminal "
                          "FROM staff_terminal GROUP BY terminal_number")
TERMINALS_PER_EMPLOYEE_SQL = ("SELECT employee_id, COUNT(*) AS num_of_terminals_worked "
                              "FROM staff_terminal GROUP BY employee_id")
PASSENGER_COUNT_SQL = "SELECT COUNT(*) AS passenger_count FROM customers"
HANGARS_PER_AIRLINE_SQL = ("SELECT airline_name_abbr, COUNT(*) AS number_of_hangars_leased "
                           "FROM hangars GROUP BY airline_name_abbr")
FLIGHTS_PER_DEPARTURE_SQL = ("SELECT general_flight_num, COUNT(primary_flight_num) AS flight_count "
                             "FROM flight_details GROUP BY general_flight_num")

EARLIEST_DEPARTURES_SQL = """
SELECT d.*, CAST(COALESCE(p.n, 0) AS INTEGER) AS customers_in_airport
FROM (SELECT * FROM secondary_flight_details
      ORDER BY take_off_time ASC NULLS FIRST, general_flight_num ASC LIMIT 2) d
LEFT JOIN (SELECT f.general_flight_num, COUNT(*) AS n
           FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
           GROUP BY f.general_flight_num) p ON d.general_flight_num = p.general_flight_num
ORDER BY d.take_off_time ASC NULLS FIRST, d.general_flight_num ASC
"""

TERMINAL_CAPACITY_REPORT_SQL = """
WITH per_dep AS (
  SELECT f.general_flight_num, COUNT(*) AS n
  FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  GROUP BY f.general_flight_num)
SELECT t.terminal_number, t.terminal_type, t.number_of_gates,
  (SELECT COUNT(*) FROM lounges l WHERE l.terminal_number = t.terminal_number) AS lounges,
  (SELECT COUNT(*) FROM staff_terminal s WHERE s.terminal_number = t.terminal_number) AS staff_assignments,
  (SELECT COUNT(DISTINCT employee_id) FROM staff_terminal s WHERE s.terminal_number = t.terminal_number) AS distinct_staff,
  (SELECT COUNT(*) FROM secondary_flight_details d WHERE d.terminal_number = t.terminal_number) AS departures,
  CAST((SELECT COALESCE(SUM(p.n), 0) FROM secondary_flight_details d JOIN per_dep p
        ON d.general_flight_num = p.general_flight_num
        WHERE d.terminal_number = t.terminal_number) AS BIGINT) AS passengers
FROM terminal t
"""

AIRLINE_ACTIVITY_REPORT_SQL = """
SELECT a.name_abbr,
  (SELECT COUNT(*) FROM flight_details f WHERE f.airline_name_abbr = a.name_abbr) AS flights,
  (SELECT COUNT(DISTINCT general_flight_num) FROM flight_details f WHERE f.airline_name_abbr = a.name_abbr) AS departures,
  (SELECT COUNT(*) FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
   WHERE f.airline_name_abbr = a.name_abbr) AS passengers,
  (SELECT COUNT(*) FROM hangars h WHERE h.airline_name_abbr = a.name_abbr) AS hangars
FROM (SELECT DISTINCT name_abbr FROM airline WHERE name_abbr IS NOT NULL) a
"""

STAFF_COVERAGE_MATRIX_SQL = """
SELECT st.terminal_number, s.job_type, COUNT(DISTINCT st.employee_id) AS distinct_staff
FROM staff_terminal st JOIN staff s ON st.employee_id = s.employee_id
GROUP BY st.terminal_number, s.job_type
"""

LOUNGE_DEMAND_SQL = """
WITH per_dep AS (
  SELECT f.general_flight_num, COUNT(*) AS n
  FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  GROUP BY f.general_flight_num)
SELECT l.lounge_id, l.lounge_name, l.terminal_number,
  CAST((SELECT COALESCE(SUM(p.n), 0) FROM secondary_flight_details d JOIN per_dep p
        ON d.general_flight_num = p.general_flight_num
        WHERE d.terminal_number = l.terminal_number) AS BIGINT) AS passengers
FROM lounges l
"""

DEPARTURES_PER_DAY_SQL = """
WITH deps AS (
  SELECT general_flight_num, CAST(take_off_time AS DATE) AS take_off_date
  FROM secondary_flight_details WHERE take_off_time IS NOT NULL),
flights AS (
  SELECT d.take_off_date, f.primary_flight_num
  FROM deps d JOIN flight_details f ON f.general_flight_num = d.general_flight_num)
SELECT d.take_off_date, d.departures,
  COALESCE(fl.flights, 0) AS flights, COALESCE(px.passengers, 0) AS passengers
FROM (SELECT take_off_date, COUNT(*) AS departures FROM deps GROUP BY 1) d
LEFT JOIN (SELECT take_off_date, COUNT(*) AS flights FROM flights GROUP BY 1) fl USING (take_off_date)
LEFT JOIN (SELECT fl.take_off_date, COUNT(*) AS passengers
           FROM flights fl JOIN customers c ON c.primary_flight_num = fl.primary_flight_num
           GROUP BY 1) px USING (take_off_date)
"""

UNASSIGNED_STAFF_SQL = """
SELECT employee_id, employee_name, job_type FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM staff_terminal st WHERE st.employee_id = s.employee_id)
"""

DELETABLE_AIRLINES_SQL = """
SELECT DISTINCT name_abbr FROM airline a
WHERE name_abbr IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flight_details f WHERE f.airline_name_abbr = a.name_abbr)
  AND NOT EXISTS (SELECT 1 FROM hangars h WHERE h.airline_name_abbr = a.name_abbr)
"""

BOARDING_WINDOW_ANOMALIES_SQL = """
SELECT general_flight_num, 'ends_before_start' AS anomaly, boarding_time_start, boarding_time_end, take_off_time
FROM secondary_flight_details WHERE boarding_time_end < boarding_time_start
UNION ALL
SELECT general_flight_num, 'starts_after_take_off', boarding_time_start, boarding_time_end, take_off_time
FROM secondary_flight_details WHERE boarding_time_start > take_off_time
UNION ALL
SELECT general_flight_num, 'ends_after_take_off', boarding_time_start, boarding_time_end, take_off_time
FROM secondary_flight_details WHERE boarding_time_end > take_off_time
"""

TERMINAL_OCCUPANCY_BY_HOUR_SQL = """
WITH stays AS (
  SELECT d.terminal_number, d.take_off_time,
         CASE WHEN regexp_full_match(c.date_time_entry,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
              THEN TRY_CAST(c.date_time_entry AS TIMESTAMP) END AS entry
  FROM customers c JOIN flight_details f ON c.primary_flight_num = f.primary_flight_num
  JOIN secondary_flight_details d ON f.general_flight_num = d.general_flight_num
  WHERE d.terminal_number IS NOT NULL),
events AS (
  SELECT terminal_number, date_trunc('hour', entry) AS hour_start, 1 AS i, 0 AS o FROM stays WHERE entry < take_off_time
  UNION ALL
  SELECT terminal_number, date_trunc('hour', take_off_time), 0, 1 FROM stays WHERE entry < take_off_time)
SELECT terminal_number, hour_start, SUM(i) AS entered, SUM(o) AS departed,
       SUM(SUM(i) - SUM(o)) OVER (PARTITION BY terminal_number ORDER BY hour_start) AS present
FROM events GROUP BY terminal_number, hour_start
"""
