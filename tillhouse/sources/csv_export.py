"""Export tables as RFC 4180 CSV files with every column name and value quoted, as many other tools do."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillhouse.functions.sql import comma_separated, literal
from tillhouse.functions.text_forms import to_text
from tillhouse.storage.files import PARQUET_OPTIONS
from tillhouse.storage.scratch import scratch_space

TARGET_FILE_BYTES = 32 << 20


def export_csv(
    df: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write ``df`` to a new ``output_dir`` as UTF-8 CSV files of about ``file_bytes``, each with a header.

    Nulls are written as unquoted empty fields, which Spark's CSV writer cannot do while quoting all other values.
    Embedded line breaks are preserved, so read the files with ``multiline``. An empty table produces one file.
    """
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    text_exprs = (to_text(f"`{field.name}`", field.dataType) for field in df.schema)
    quoted_exprs = (
        f"""coalesce('"' || replace({expr}, '"', '""') || '"', '')"""
        for expr in text_exprs
    )
    with scratch_space(**PARQUET_OPTIONS) as materialize:
        records = materialize(
            df.selectExpr(f"concat_ws(',', {comma_separated(quoted_exprs)}) AS record")
        )
        num_files = math.ceil(
            (records.agg(F.sum(octet_length("record"))).first()[0] or 1) / file_bytes
        )
        file_ids = df.sparkSession.range(num_files)
        headers = file_ids.selectExpr(
            f"{literal(header)} AS record", "int(id) AS file", "0 AS place"
        )
        position_hash = "xxhash64(_metadata.file_name, _metadata.row_index)"
        bucketed_df = headers.union(
            records.selectExpr(
                "record", f"int(pmod({position_hash}, {num_files}))", "1"
            )
        )
        sorted_df = bucketed_df.repartitionById(num_files, "file").sortWithinPartitions(
            "place"
        )
        sorted_df.select("record").write.option("maxRecordsPerFile", 0).text(
            output_dir, lineSep="\r\n"
        )
