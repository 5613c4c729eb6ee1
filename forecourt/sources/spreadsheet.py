"""One spreadsheet file from many tasks.

Lines are sorted and written in parallel, one part per task, and the finished
parts are then joined byte by byte behind the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
LINE_END = "\r\n"


def csv_field(col: Column) -> Column:
    """A CSV field: quoted (quotes doubled) when it holds ';', '"', CR or LF."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    needs = text.rlike('[;"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)


def write_spreadsheet(
    rows: DataFrame, headers: Sequence[tuple[str, str]], order: Sequence[Column], out_dir: str
) -> str:
    """Write ``rows`` as one semicolon CSV file in a new folder; returns its path.

    UTF-8 with a BOM, CRLF line ends, one header line. ``headers`` gives each
    column and its label in file order. ``order`` must make the order total;
    without it the rows keep the order they have. Line breaks inside fields stay
    as they are. The parts are copied as a stream, so the file may be of any size.
    """
    spark = rows.sparkSession
    lines = rows.select(F.concat_ws(";", *[csv_field(F.col(name)) for name, _ in headers]).alias("value"), "*")
    if order:
        lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    hadoop = spark._jvm.org.apache.hadoop
    folder = hadoop.fs.Path(out_dir)
    conf = spark._jsc.hadoopConfiguration()
    fs = folder.getFileSystem(conf)
    if fs.exists(folder):
        raise FileExistsError(out_dir)
    parts = hadoop.fs.Path(folder, "_parts")
    lines.select("value").write.option("lineSep", LINE_END).text(parts.toString())
    found = sorted(
        status.getPath().toString() for status in fs.listStatus(parts) if status.getPath().getName().startswith("part-")
    )
    target = hadoop.fs.Path(folder, "part-0.csv")
    file = fs.create(target)
    file.write(bytearray((BOM + ";".join(label for _, label in headers) + LINE_END).encode()))
    for name in found:
        part = fs.open(hadoop.fs.Path(name))
        hadoop.io.IOUtils.copyBytes(part, file, conf, False)
        part.close()
    file.close()
    fs.delete(parts, True)  # written above
    return target.toString()
