"""Encode and decode CSV and Parquet files as binary values, for tables with many small files.

Spark initializes a reader or writer for every file and assigns at most a few dozen files to a task.
For a file of a hundred rows, this overhead far exceeds the time spent processing the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlink.storage.calls import build_file_call


def encode(
    df: DataFrame,
    partition_col: str,
    sort_exprs: Sequence[str],
    format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Serialize each partition's data columns into file ``content``, sorted by ``sort_exprs``."""
    data_cols = [name for name in df.columns if name != partition_col]
    sort_keys = {f"_key_{i}": F.expr(key) for i, key in enumerate(sort_exprs)}
    groups = df.withColumns(sort_keys).groupBy(partition_col)
    if format == "csv":
        line = F.to_csv(F.struct(*data_cols), options).alias("line")
        lines = F.sort_array(F.collect_list(F.struct(*sort_keys, line)))["line"]
        text = F.concat_ws("\n", F.lit(",".join(data_cols)), lines, F.lit(""))
        return groups.agg(text.cast("binary").alias("content"))
    sort_order = [(key, "ascending") for key in sort_keys]

    def encode_parquet(table: pa.Table) -> pa.Table:
        if sort_order:
            table = table.take(
                pc.sort_indices(table, sort_order, null_placement="at_start")
            )
        sink = pa.BufferOutputStream()
        pq.write_table(table.select(data_cols), sink, store_schema=False)
        return pa.table(
            {
                partition_col: table[partition_col][:1],
                "content": [sink.getvalue().to_pybytes()],
            }
        )

    return groups.applyInArrow(
        lambda table: encode_parquet(table), f"`{partition_col}` string, content binary"
    )


def decode(
    files: DataFrame,
    partition_col: str,
    schema: str,
    format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Read the listed files using ``schema``, taking ``partition_col`` from the file listing."""
    data_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name != partition_col]
    )
    content = build_file_call(
        files.sparkSession, "ReadBytes", "binary", "file_path", F.lit(0), "n_bytes"
    )
    if format == "csv":
        lines = files.select(
            partition_col, F.posexplode(F.split(content.cast("string"), r"\r?\n"))
        )
        row = F.from_csv("col", data_schema.toDDL(), options).alias("row")
        return (
            lines.where("pos > 0 and trim(col) != ''")
            .select(partition_col, row)
            .select(partition_col, "row.*")
        )
    data_cols = data_schema.fieldNames()
    output_schema = StructType([*data_schema]).add(partition_col, "string")
    arrow_schema = to_arrow_schema(output_schema)

    def decode_parquet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_value, data in zip(*batch.columns):
                file = pq.ParquetFile(
                    pa.BufferReader(data.as_buffer()), pre_buffer=False
                )
                for row_batch in file.iter_batches(
                    columns=data_cols, use_threads=False
                ):
                    row_batch = row_batch.append_column(
                        partition_col, pa.repeat(partition_value, len(row_batch))
                    )
                    yield (
                        row_batch
                        if row_batch.schema == arrow_schema
                        else row_batch.cast(arrow_schema)
                    )

    return files.select(partition_col, content.alias("content")).mapInArrow(
        decode_parquet, output_schema
    )
