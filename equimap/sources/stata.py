"""Stata (.dta) survey files decoded on the executors and landed as tables.

Files are read with ``binaryFile`` and decoded by pandas inside
``mapInPandas``, one file per task, so a folder of many files is decoded in
parallel. A first small job reads only each file's variable list and types
to build one Spark schema; the second job decodes the rows. Value labels
are decoded to text, or left as their numeric codes.

``binaryFile`` hands each file whole to one task, so a single file must
stay under 2 GB; land the rows as Parquet once and let every later job
read the Parquet, which Spark can split, prune and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .folder import _case_glob

_KINDS = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _files(spark: SparkSession, path: str) -> DataFrame:
    target = path.rstrip("/")
    if not target.lower().endswith(".dta") and "*" not in target:
        target = f"{target}/*.{_case_glob('dta')}"
    try:
        files = spark.read.format("binaryFile").load(target)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"DTA file not found: {path}") from err
        raise
    return files.select("path", "content")


def stata_schema(spark: SparkSession, path: str, *, convert_categoricals: bool = True) -> T.StructType:
    """One schema for all files: columns in first-seen order; mixed kinds become text."""
    files = _files(spark, path)

    def describe(batches):
        import io as _io

        import pandas as _pd

        def kind(dtype):
            if isinstance(dtype, _pd.CategoricalDtype):
                return "string"
            if _pd.api.types.is_bool_dtype(dtype) or _pd.api.types.is_integer_dtype(dtype):
                return "long"
            if _pd.api.types.is_float_dtype(dtype):
                return "double"
            return "string"

        for batch in batches:
            rows = []
            for p, content in zip(batch["path"], batch["content"]):
                reader = _pd.read_stata(_io.BytesIO(content), convert_categoricals=convert_categoricals,
                                        iterator=True)
                head = reader.read(1)
                for i, (col, dtype) in enumerate(head.dtypes.items()):
                    rows.append((p, i, str(col), kind(dtype)))
            yield _pd.DataFrame(rows, columns=["path", "pos", "name", "kind"])

    described = files.mapInPandas(describe, "path string, pos int, name string, kind string")
    meta = described.groupBy("name").agg(
        F.min(F.struct("path", "pos")).alias("first"), F.collect_set("kind").alias("kinds")).collect()
    if not meta:
        raise ValueError(f"No DTA files with columns under {path}")
    ordered = sorted(meta, key=lambda r: (r["first"]["path"], r["first"]["pos"]))
    fields = []
    for r in ordered:
        kinds = set(r["kinds"])
        kind = kinds.pop() if len(kinds) == 1 else ("double" if kinds <= {"long", "double"} else "string")
        fields.append(T.StructField(r["name"], _KINDS[kind]))
    return T.StructType(fields)


def ingest_stata(spark: SparkSession, path: str, *, convert_categoricals: bool = True,
                 schema: T.StructType | None = None, source_column: str | None = None) -> DataFrame:
    """Decode every .dta file under ``path`` into one table (columns a file lacks are null)."""
    schema = schema or stata_schema(spark, path, convert_categoricals=convert_categoricals)
    out_schema = schema
    if source_column:
        out_schema = T.StructType([*schema.fields, T.StructField(source_column, T.StringType())])
    files = _files(spark, path)
    fields = [(f.name, f.dataType.typeName()) for f in schema.fields]

    def decode(batches):
        import io as _io

        import pandas as _pd

        for batch in batches:
            for p, content in zip(batch["path"], batch["content"]):
                frame = _pd.read_stata(_io.BytesIO(content), convert_categoricals=convert_categoricals,
                                       convert_missing=False, preserve_dtypes=True)
                out = {}
                for name, type_name in fields:
                    col = frame[name] if name in frame.columns else _pd.Series([None] * len(frame), dtype=object)
                    if type_name == "long":
                        out[name] = _pd.to_numeric(col, errors="coerce").astype("Int64")
                    elif type_name == "double":
                        out[name] = _pd.to_numeric(col, errors="coerce").astype("float64")
                    else:
                        text = col.astype(object)
                        out[name] = text.where(text.notna(), None).map(lambda v: None if v is None else str(v))
                result = _pd.DataFrame(out)
                if source_column:
                    result[source_column] = p
                yield result

    return files.mapInPandas(decode, out_schema)


def land_stata(spark: SparkSession, path: str, out_path: str, *, convert_categoricals: bool = True) -> DataFrame:
    """Decode and write the rows as Parquet; return the landed table."""
    ingest_stata(spark, path, convert_categoricals=convert_categoricals).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
