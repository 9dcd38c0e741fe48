"""Directory listing and marker file utilities built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_WRITTEN_BY_SPARK = re.compile(r"part-.*|_.*|\..*\.crc")


def join(folder: str, *names: str) -> str:
    """Join path components onto a base directory."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(name: str) -> str:
    """Escape glob characters so that Spark readers treat the file name literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def escape_paths(folder: str, names: Iterable[str]) -> list[str]:
    """Return a path under ``folder`` for each name, escaping glob characters in the name."""
    return [join(folder, escape_glob(name)) for name in names]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such folder: {folder}")
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_overwrite(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise if the path exists and contains anything other than Spark table output.

    Spark's overwrite mode clears its target, so a mistyped path could wipe an unrelated directory.
    """
    for name in list_names(spark, path) if exists(spark, path) else []:
        is_partition = partition is not None and name.startswith(f"{partition}=")
        if not is_partition and not _WRITTEN_BY_SPARK.fullmatch(name):
            raise FileExistsError(
                f"will not replace {path}, since {name} is no earlier output"
            )


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file. The trailing newline lets readers detect partial writes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or ``None`` if it is missing or partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def input_entry_name(spark: SparkSession, folder: str) -> Column:
    """Return the name of the top-level entry in ``folder`` that each scanned row came from."""
    return F.substring_index(input_relative_path(spark, folder), "/", 1)


def input_relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the source file path of each scanned row, relative to ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    prefix = (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    encoded_path = F.substr(path, F.instr(path, prefix) + len(prefix))
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
