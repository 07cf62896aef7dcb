"""Reshaping nested records: flattening structs, exploding sections, listing paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted paths of every non-struct field, structs recursed, lists kept whole."""
    out = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out += leaf_columns(field.dataType, f"{path}.")
        else:
            out.append((path, field.dataType))
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Lift every struct leaf to a top-level column named by its path, dots as underscores."""
    cols = []
    for path, _ in leaf_columns(df.schema):
        parts = path.split(".")
        c = F.col(parts[0])
        for p in parts[1:]:
            c = c.getField(p)
        cols.append(c.alias("_".join(parts)))
    return df.select(*cols)


def explode_sections(df: DataFrame, sections: Sequence[str], header: Sequence[str]) -> DataFrame:
    """One row per element of each section's ``Data`` list, with section name and 0-based position.

    All sections are gathered into one array per record and exploded once, so
    the feed is scanned a single time.  Rows have the members of all sections,
    null where a section lacks one.
    """
    members: dict[str, T.DataType] = {}
    for s in sections:
        for field in df.schema[s].dataType["Data"].dataType.elementType.fields:
            members.setdefault(field.name, field.dataType)

    def tag(section: str):
        own = df.schema[section].dataType["Data"].dataType.elementType.fieldNames()

        def item(x: Column) -> Column:
            return F.struct(*[(x.getField(m) if m in own else F.lit(None)).cast(t).alias(m) for m, t in members.items()])

        return lambda x, i: F.struct(F.lit(section).alias("section"), i.alias("position"),
                                     F.when(x.isNotNull(), item(x)).alias("item"))

    parts = []
    for s in sections:
        data = F.coalesce(F.col(s).getField("Data"), F.array())
        parts.append(F.transform(data, tag(s)))
    gathered = F.concat(*parts) if len(parts) > 1 else parts[0]
    return df.select(*header, F.inline(gathered))


def present_paths(df: DataFrame, sections: Sequence[str], group: str) -> DataFrame:
    """Per ``group`` value, every field path with whether some record has a non-null value there.

    Paths are the top-level columns, ``<section>.Data`` and
    ``<section>.Data.<member>`` for each member of the section rows, plus
    ``.Text`` under lookup objects.  One aggregation computes all flags.
    """
    def has_member(*names: str):
        def pred(x):
            for n in names:
                x = x.getField(n)
            return x.isNotNull()
        return pred

    checks: list[tuple[str, Column]] = []
    for name in df.columns:
        checks.append((name, F.col(name).isNotNull()))
    for s in sections:
        data = F.col(s).getField("Data")
        checks.append((f"{s}.Data", data.isNotNull()))
        element = df.schema[s].dataType["Data"].dataType.elementType
        for member in element.fields:
            checks.append((f"{s}.Data.{member.name}",
                           F.coalesce(F.exists(data, has_member(member.name)), F.lit(False))))
            if isinstance(member.dataType, T.StructType):
                for sub in member.dataType.fields:
                    checks.append((f"{s}.Data.{member.name}.{sub.name}", F.coalesce(
                        F.exists(data, has_member(member.name, sub.name)), F.lit(False))))
    flags = df.groupBy(group).agg(*[F.max(c).alias(f"p{i}") for i, (_, c) in enumerate(checks)])
    items = [F.struct(F.lit(p).alias("path"), F.col(f"p{i}").alias("present"))
             for i, (p, _) in enumerate(checks)]
    return flags.select(group, F.inline(F.array(*items)))


def unwrap_lookup_text(df: DataFrame) -> DataFrame:
    """Replace every struct column that carries a ``Text`` member by that member."""
    cols = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.StructType) and "Text" in dtype.fieldNames():
            cols.append(F.col(f"`{field.name}`").getField("Text").alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)
