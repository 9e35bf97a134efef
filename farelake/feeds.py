"""Source feeds and their declared schemas.

Types are declared once here instead of being inferred per file, so every month of a feed has the same schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Column names mapped to Spark SQL types, in table order."""


def to_ddl(columns: Columns) -> str:
    """Return a DDL schema string for Spark's readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A published dataset."""

    name: str
    columns: Columns

    @property
    def required_column(self) -> str:
        """The column a valid file must contain. Used to detect unrelated files, such as a saved error page."""
        return next(iter(self.columns))


@dataclass(frozen=True, eq=False)
class Service(Feed):
    """A feed of trip records, published monthly."""

    pickup: str
    dropoff: str

    @property
    def required_column(self) -> str:
        return self.pickup

    @property
    def shared_names(self) -> dict[str, str]:
        """Pickup and dropoff timestamp and zone columns, mapped to their canonical names in models and reports."""
        return {
            self.pickup: "pickup_datetime",
            self.dropoff: "dropoff_datetime",
            "pulocationid": "pickup_locationid",
            "dolocationid": "dropoff_locationid",
        }


YELLOW = Service(
    name="yellow",
    columns={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
)

GREEN = Service(
    name="green",
    columns={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "bigint",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
)

FHV = Service(
    name="fhv",
    columns={
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "bigint",
        "affiliated_base_number": "string",
    },
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
)

ZONES = Feed(
    name="zones",
    columns={
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
)

CAB_SERVICES = (YELLOW, GREEN)
"""The metered services, whose records include fares."""

SERVICES = (YELLOW, GREEN, FHV)

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)
"""Columns that should sum to a cab trip's ``total_amount``. Only green cabs have ``ehail_fee``."""


def service_named(name: str) -> Service:
    """Look up a service by name: ``yellow``, ``green`` or ``fhv``."""
    for service in SERVICES:
        if service.name == name:
            return service
    raise ValueError(
        f"unknown service {name!r}; expected one of {[service.name for service in SERVICES]}"
    )
