"""Declared table models: the normalised accident schema and the star schema.

A model lists each table's columns with Spark type, declared text width, nullability,
uniqueness and the table a foreign key refers to. Loaders create tables from it, checks
enforce it, and load order follows its references.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    width: int | None = None
    nullable: bool = False
    unique: bool = False
    references: str | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    key: str = "id"
    natural_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)

    @property
    def foreign_keys(self) -> list[Col]:
        return [c for c in self.columns if c.references]


def _id() -> Col:
    return Col("id", "bigint", unique=True)


def _fk(name: str, parent: str) -> Col:
    return Col(name, "bigint", nullable=True, references=parent)


def _name(width: int, column: str = "name") -> Col:
    return Col(column, "string", width=width, unique=True)


# The normalised accident model: nine flat lookups, five lookups with parents, the seeded
# countries and the accident table, listed parents first.
NORMALISED = (
    Table("light_conditions", (_id(), _name(45)), natural_key=("name",)),
    Table("weather_conditions", (_id(), _name(45)), natural_key=("name",)),
    Table("road_surface_conditions", (_id(), _name(75)), natural_key=("name",)),
    Table("vehicle_category", (_id(), _name(75)), natural_key=("name",)),
    Table("junction_detail", (_id(), _name(45)), natural_key=("name",)),
    Table("road_type", (_id(), _name(75)), natural_key=("name",)),
    Table("day_of_week", (_id(), _name(45, "day_of_week")), natural_key=("day_of_week",)),
    Table("season", (_id(), _name(45, "season")), natural_key=("season",)),
    Table("part_of_day", (_id(), _name(45)), natural_key=("name",)),
    Table("country", (_id(), _name(75), Col("population", "int")), natural_key=("name",)),
    Table("vehicle_type", (_id(), _name(75), Col("wheels", "int"), Col("capacity", "int"),
                           _fk("category_fk", "vehicle_category")), natural_key=("name",)),
    Table("police_force", (_id(), _name(75), _fk("country_fk", "country")), natural_key=("name",)),
    Table("local_authority", (_id(), _name(75), _fk("police_force_fk", "police_force")), natural_key=("name",)),
    Table("accident_date", (_id(), Col("date", "date", unique=True), _fk("day_of_week_fk", "day_of_week"),
                            _fk("season_fk", "season")), natural_key=("date",)),
    Table("accident_time", (_id(), Col("time", "string", width=45, unique=True),
                            _fk("part_of_day_fk", "part_of_day")), natural_key=("time",)),
    Table("accident", (
        _id(), Col("latitude", "double"), Col("longitude", "double"),
        Col("urban_or_rural_area", "string", width=45), Col("number_of_casualties", "int"),
        Col("number_of_vehicles", "int"), Col("accident_severity", "string", width=45),
        Col("speed_limit", "int"),
        _fk("accident_date_fk", "accident_date"), _fk("accident_time_fk", "accident_time"),
        _fk("local_authority_fk", "local_authority"), _fk("road_type_fk", "road_type"),
        _fk("junction_detail_fk", "junction_detail"), _fk("vehicle_type_fk", "vehicle_type"),
        _fk("road_surface_conditions_fk", "road_surface_conditions"),
        _fk("weather_conditions_fk", "weather_conditions"),
        _fk("light_conditions_fk", "light_conditions"))),
)

# The star model: five dimensions with surrogate keys, then the fact.
STAR = (
    Table("dim_conditions", (
        Col("conditions_tk", "bigint", unique=True), Col("weather", "string", width=75),
        Col("road_surface", "string", width=75), Col("light", "string", width=75)),
        key="conditions_tk", natural_key=("weather", "road_surface", "light")),
    Table("dim_location", (
        Col("location_tk", "bigint", unique=True), Col("latitude", "double"), Col("longitude", "double"),
        Col("urban_or_rural_area", "string", width=45), Col("local_authority", "string", width=75),
        Col("police_force", "string", width=75), Col("country_id", "int"),
        Col("country", "string", width=75), Col("population", "int"),
        Col("date_from", "timestamp_ntz"), Col("date_to", "timestamp_ntz", nullable=True),
        Col("is_current", "boolean")),
        key="location_tk", natural_key=("latitude", "longitude")),
    Table("dim_road", (
        Col("road_tk", "bigint", unique=True), Col("junction_detail", "string", width=45),
        Col("road_type", "string", width=75), Col("speed_limit", "int")),
        key="road_tk", natural_key=("junction_detail", "road_type", "speed_limit")),
    Table("dim_time", (
        Col("time_tk", "bigint", unique=True), Col("time", "string", width=45),
        Col("part_of_day", "string", width=45), Col("date", "date"),
        Col("day_of_week", "string", width=45), Col("season", "string", width=45)),
        key="time_tk", natural_key=("time", "date")),
    Table("dim_vehicle", (
        Col("vehicle_tk", "bigint", unique=True), Col("vehicle_type", "string", width=75, unique=True),
        Col("capacity", "int"), Col("wheels", "int"), Col("category", "string", width=75)),
        key="vehicle_tk", natural_key=("vehicle_type",)),
    Table("fact_accident", (
        Col("accidents_tk", "bigint", unique=True), Col("number_of_casualties", "int"),
        Col("number_of_vehicles", "int"), Col("accident_severity", "string", width=45),
        _fk("time_tk", "dim_time"), _fk("location_tk", "dim_location"),
        _fk("conditions_tk", "dim_conditions"), _fk("vehicle_tk", "dim_vehicle"),
        _fk("road_tk", "dim_road")),
        key="accidents_tk"),
)


def table(model: tuple[Table, ...], name: str) -> Table:
    for t in model:
        if t.name == name:
            return t
    raise KeyError(name)


def load_order(model: tuple[Table, ...]) -> list[str]:
    """Table names with every referenced table before the tables that refer to it."""
    done: list[str] = []
    pending = list(model)
    while pending:
        progressed = False
        for t in list(pending):
            if all(fk.references in done or fk.references == t.name for fk in t.foreign_keys):
                done.append(t.name)
                pending.remove(t)
                progressed = True
        if not progressed:
            raise ValueError(f"foreign keys form a cycle among {[t.name for t in pending]}")
    return done
