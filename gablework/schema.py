"""Schemas and constraints for the five marketplace tables.

Parquet enforces no constraints, so they are declared once here. Loading, auditing, repair and
data generation are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values and limits of the marketplace's columns.
STATUSES = ("active", "sold", "pending")
PROPERTY_TYPES = ("condo", "house", "apartment", "townhouse", "land")
MAX_TEXT_BYTES = 65_535
MAX_PRICE = 999_999_999_999
UNSIGNED_BYTE = (0, 255)
UNSIGNED_INT = (0, 4_294_967_295)


@dataclass(frozen=True)
class ColumnSpec:
    """A column's storage type and value constraints.

    ``offered_type`` is the wider type used for incoming data, so that an out-of-range value can be
    reported instead of overflowing.
    """

    name: str
    type: DataType
    required: bool = True
    default: str | int | None = None
    defaults_to_load_time: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    bounds: tuple[int, int] | None = None
    choices: tuple[str, ...] = ()
    offered_type: DataType | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)

    @property
    def is_time(self) -> bool:
        return isinstance(self.type, TimestampNTZType)

    @property
    def sql_type(self) -> str:
        return self.type.simpleString()

    @property
    def may_be_omitted(self) -> bool:
        return (
            not self.required or self.defaults_to_load_time or self.default is not None
        )


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns. Text is normalized before comparison."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing a parent table's id. Loads and audits ignore it unless ``enforced``."""

    column: str
    parent: TableSpec
    enforced: bool = True


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint. As in SQL, only a false result violates it; null passes."""

    name: str
    predicate: str


@dataclass(frozen=True, eq=False, repr=False)
class TableSpec:
    """A table definition. The first column is the primary key; ``delivery`` names the input."""

    name: str
    delivery: str
    columns: tuple[ColumnSpec, ...]
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    alias: str | None = None

    def __repr__(self) -> str:
        return f"TableSpec({self.name})"

    def column(self, name: str) -> ColumnSpec:
        return {column.name: column for column in self.columns}[name]

    @property
    def database_name(self) -> str:
        """The table's name in the marketplace's relational database."""
        return self.alias or self.name

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def time(self) -> str | None:
        """The name of the creation timestamp column. Images have none."""
        return next((column.name for column in self.columns if column.is_time), None)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_columns(self) -> tuple[ColumnSpec, ...]:
        """All columns except the primary key, which is assigned at load time."""
        return self.columns[1:]

    @property
    def enforced_keys(self) -> list[ForeignKey]:
        return [
            foreign_key for foreign_key in self.foreign_keys if foreign_key.enforced
        ]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )

    @property
    def delivery_schema(self) -> StructType:
        """The input schema. ``seq`` is a row's arrival order and ``batch_id`` its insert batch."""
        metadata_fields = [
            StructField("seq", LongType()),
            StructField("batch_id", LongType()),
        ]
        value_fields = [
            StructField(c.name, c.offered_type or c.type) for c in self.value_columns
        ]
        return StructType(metadata_fields + value_fields)


def _id(name: str, required: bool = True) -> ColumnSpec:
    return ColumnSpec(name, LongType(), required)


def _string_column(name: str, max_chars: int, required: bool = True) -> ColumnSpec:
    return ColumnSpec(name, StringType(), required, max_chars=max_chars)


def _text_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, StringType(), required=False, max_bytes=MAX_TEXT_BYTES)


def _room_count_column(name: str) -> ColumnSpec:
    return ColumnSpec(
        name, ShortType(), bounds=UNSIGNED_BYTE, offered_type=IntegerType()
    )


def _timestamp_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, TimestampNTZType(), defaults_to_load_time=True)


USER_IDENTITY = Check("user_identity", "trim(username) <> '' OR trim(email) <> ''")
IMAGE_ORDER = Check("image_order", "img_order > 0")
INQUIRY_CONTACT = Check(
    "inquiry_contact",
    "coalesce(trim(message), '') <> '' OR coalesce(trim(phone_number), '') <> ''",
)

USERS = TableSpec(
    "users",
    delivery="incoming_users",
    columns=(
        _id("user_id"),
        _string_column("username", 50),
        _string_column("email", 100),
        _string_column("password_hash", 255),
        _string_column("phone_number", 20, required=False),
        _timestamp_column("created_at"),
    ),
    unique_keys=(UniqueKey("username", ("username",)), UniqueKey("email", ("email",))),
    checks=(USER_IDENTITY,),
)

LISTINGS = TableSpec(
    "listings",
    delivery="incoming_listings",
    alias="properties",
    columns=(
        _id("property_id"),
        _id("owner_id"),
        _string_column("address", 255),
        _string_column("city", 100),
        _string_column("state", 100),
        _string_column("zipcode", 20, required=False),
        ColumnSpec(
            "price",
            DecimalType(12, 0),
            bounds=(-MAX_PRICE, MAX_PRICE),
            offered_type=LongType(),
        ),
        _text_column("description"),
        _room_count_column("bedrooms"),
        _room_count_column("bathrooms"),
        ColumnSpec("sqft", LongType(), bounds=UNSIGNED_INT),
        _timestamp_column("listing_at"),
        ColumnSpec("status", StringType(), default="active", choices=STATUSES),
        ColumnSpec("property_type", StringType(), choices=PROPERTY_TYPES),
    ),
    foreign_keys=(ForeignKey("owner_id", USERS),),
)

IMAGES = TableSpec(
    "property_images",
    delivery="incoming_images",
    columns=(
        _id("img_id"),
        _id("property_id"),
        _string_column("img_url", 255),
        ColumnSpec("img_order", LongType(), default=1, bounds=UNSIGNED_INT),
        _string_column("alt_text", 255, required=False),
    ),
    unique_keys=(
        UniqueKey("image_url", ("property_id", "img_url")),
        UniqueKey("image_slot", ("property_id", "img_order")),
    ),
    foreign_keys=(ForeignKey("property_id", LISTINGS),),
    checks=(IMAGE_ORDER,),
)

FAVORITES = TableSpec(
    "favorites",
    delivery="incoming_favorites",
    columns=(
        _id("favorite_id"),
        _id("user_id"),
        _id("property_id"),
        _timestamp_column("created_at"),
    ),
    unique_keys=(UniqueKey("favorite_pair", ("user_id", "property_id")),),
    foreign_keys=(
        ForeignKey("user_id", USERS, enforced=False),
        ForeignKey("property_id", LISTINGS, enforced=False),
    ),
)

INQUIRIES = TableSpec(
    "inquiries",
    delivery="incoming_inquiries",
    columns=(
        _id("inquiry_id"),
        _id("user_id"),
        _id("property_id"),
        _id("agent_id", required=False),
        _text_column("message"),
        _string_column("phone_number", 20, required=False),
        _timestamp_column("inquiry_at"),
    ),
    foreign_keys=(
        ForeignKey("user_id", USERS),
        ForeignKey("property_id", LISTINGS),
        ForeignKey("agent_id", USERS),
    ),
    checks=(INQUIRY_CONTACT,),
)

# Parents come before their children; tables in the same level do not depend on each other.
DEPENDENCY_LEVELS = ((USERS,), (LISTINGS,), (IMAGES, FAVORITES, INQUIRIES))
TABLES = tuple(spec for level in DEPENDENCY_LEVELS for spec in level)
