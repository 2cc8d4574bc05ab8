"""Declared schemas and rules of the airport database.

Each table is declared once: the stored column types, the declared SQL type of each
column (text length limits, 32-bit integers), the primary key, the required columns,
the foreign keys and the column defaults. Integrity checks, loading and mutations are
driven by these declarations instead of being written per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INT_MIN = -2147483648
INT_MAX = 2147483647

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BooleanType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    varchar: dict[str, int] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    # Columns stored as raw text whose declared type is 'int' or 'datetime'.
    raw_text: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c, t, True,
                          {"varchar": self.varchar[c]} if c in self.varchar else {})
            for c, t in self.columns
        ])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


TERMINAL = TableSpec(
    "terminal",
    (("terminal_number", L), ("terminal_type", S), ("number_of_gates", I)),
    key=("terminal_number",),
    required=("terminal_type",),
    varchar={"terminal_type": 20},
    int_columns=("terminal_number", "number_of_gates"),
)

AIRLINE = TableSpec(
    "airline",
    (("airline_name", S), ("name_abbr", S), ("number_of_planes", I)),
    key=("name_abbr",),
    required=("airline_name",),
    varchar={"airline_name": 20, "name_abbr": 5},
    int_columns=("number_of_planes",),
    defaults={"number_of_hangars_leased": 0},
    unique=("airline_name",),
)

DEPARTURES = TableSpec(
    "secondary_flight_details",
    (("general_flight_num", S), ("next_destination", S), ("terminal_number", L),
     ("gate_number", S), ("boarding_time_start", TS), ("boarding_time_end", TS),
     ("take_off_time", TS)),
    key=("general_flight_num",),
    varchar={"general_flight_num": 10, "next_destination": 100, "gate_number": 4},
    int_columns=("terminal_number",),
    foreign_keys=(ForeignKey("terminal_number", "terminal", "terminal_number"),),
    defaults={"customers_in_airport": 0},
)

FLIGHTS = TableSpec(
    "flight_details",
    (("primary_flight_num", S), ("general_flight_num", S), ("airline_name_abbr", S)),
    key=("primary_flight_num",),
    varchar={"primary_flight_num": 10, "general_flight_num": 10, "airline_name_abbr": 5},
    foreign_keys=(
        ForeignKey("general_flight_num", "secondary_flight_details", "general_flight_num", "cascade"),
        ForeignKey("airline_name_abbr", "airline", "name_abbr"),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    (("customer_name", S), ("customer_phone", S), ("customer_address", S),
     ("customer_id_number", S), ("customer_id_type", S), ("customer_nationality", S),
     ("date_time_entry", S), ("primary_flight_num", S)),
    key=("customer_id_number",),
    varchar={"customer_name": 50, "customer_address": 100, "customer_id_number": 20,
             "customer_id_type": 20, "customer_nationality": 20, "primary_flight_num": 10},
    foreign_keys=(ForeignKey("primary_flight_num", "flight_details", "primary_flight_num", "cascade"),),
    raw_text={"customer_phone": "int", "date_time_entry": "datetime"},
)

LOUNGES = TableSpec(
    "lounges",
    (("lounge_id", L), ("lounge_name", S), ("terminal_number", L)),
    key=("lounge_id",),
    varchar={"lounge_name": 50},
    int_columns=("lounge_id", "terminal_number"),
    foreign_keys=(ForeignKey("terminal_number", "terminal", "terminal_number"),),
    defaults={"lounge_name": "Lounge"},
)

HANGARS = TableSpec(
    "hangars",
    (("hangar_id", L), ("airline_name_abbr", S)),
    key=("hangar_id",),
    varchar={"airline_name_abbr": 5},
    int_columns=("hangar_id",),
    foreign_keys=(ForeignKey("airline_name_abbr", "airline", "name_abbr"),),
)

STAFF = TableSpec(
    "staff",
    (("employee_id", L), ("employee_name", S), ("employee_address", S),
     ("employee_phone_number", L), ("job_type", S)),
    key=("employee_id",),
    required=("employee_name", "employee_address", "employee_phone_number"),
    varchar={"employee_name": 50, "employee_address": 100, "job_type": 15},
    int_columns=("employee_id", "employee_phone_number"),
)

STAFF_TERMINAL = TableSpec(
    "staff_terminal",
    (("employee_id", L), ("terminal_number", L)),
    key=("employee_id", "terminal_number"),
    int_columns=("employee_id", "terminal_number"),
    foreign_keys=(
        ForeignKey("employee_id", "staff", "employee_id"),
        ForeignKey("terminal_number", "terminal", "terminal_number"),
    ),
)

# The nine airport tables in the order their parents come first.
AIRPORT_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (TERMINAL, AIRLINE, DEPARTURES, LOUNGES, HANGARS, STAFF,
                        FLIGHTS, STAFF_TERMINAL, CUSTOMERS)
}

# Logs that feed the change-applying, streaming and access-audit jobs.
CHANGE_LOG = T.StructType([
    T.StructField("seq", L), T.StructField("change_time", TS), T.StructField("op", S),
    T.StructField("table_name", S), T.StructField("row_key", S), T.StructField("ref_key", S),
    T.StructField("new_value", S),
])
GRANT_LOG = T.StructType([
    T.StructField("seq", L), T.StructField("grant_time", TS), T.StructField("action", S),
    T.StructField("grantee", S), T.StructField("grantee_is_role", B),
    T.StructField("privilege", S), T.StructField("object_name", S), T.StructField("role_name", S),
])
ACCESS_LOG = T.StructType([
    T.StructField("access_id", L), T.StructField("access_time", TS), T.StructField("user_name", S),
    T.StructField("privilege", S), T.StructField("object_name", S),
])

LOG_SCHEMAS: dict[str, T.StructType] = {
    "change_log": CHANGE_LOG, "grant_log": GRANT_LOG, "access_log": ACCESS_LOG,
}

# Stored procedures that access rights can name.
PROCEDURES = ("get_customer_info_login", "update_take_off_time")

# Counter columns and their types once derived.
COUNTER_TYPES = {"customers_in_airport": I, "number_of_hangars_leased": I}


def schema_of(name: str) -> T.StructType:
    if name in AIRPORT_TABLES:
        return AIRPORT_TABLES[name].schema
    return LOG_SCHEMAS[name]


def child_links() -> list[tuple[str, ForeignKey]]:
    """Every (child table, foreign key) pair, in declared order."""
    return [(spec.name, fk) for spec in AIRPORT_TABLES.values() for fk in spec.foreign_keys]
