"""Gives tasks access to the session's file systems, with its schemes, endpoints and credentials.

These are Hadoop file systems, accessible only from the JVM side of a task, so the calls are
implemented in ``FileCall.java``. Janino, the compiler Spark uses for generated code, compiles that
file once per application, so no build or install step is needed.
"""

from __future__ import annotations

import functools
import threading
import uuid
import zipfile
from importlib import resources
from pathlib import Path

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location, get_hadoop_conf
from kithlink.settings import Limit

# Target number of calls per task, given that a remote storage call takes tens of milliseconds.
CALLS_PER_TASK = Limit("spark.kithlink.fileCallsPerTask", 1000)

_MOUNTED_FILES_CLASS = "kithlink.storage.FileCall$MountedFiles"

_compile_lock = threading.Lock()


def build_file_call(
    spark: SparkSession, call_name: str, result_type: str, *args: Column | str
) -> Column:
    """Build a column that runs the named file call per row. String ``args`` are column names."""
    java_udf = spark._jvm.functions.udf(
        _create_file_call(spark, call_name), _parse_java_type(spark, result_type)
    )
    java_cols = [(F.col(arg) if isinstance(arg, str) else arg)._jc for arg in args]
    return Column(java_udf.apply(spark._jvm.PythonUtils.toSeq(java_cols)))


def run_file_calls(df: DataFrame, call_name: str, *args: Column | str) -> None:
    """Eagerly run the named file call for every row."""
    call_col = build_file_call(df.sparkSession, call_name, "boolean", *args)
    df.select(call_col).write.format("noop").mode("append").save()


def list_folder_entries(folders: DataFrame) -> DataFrame:
    """List the folders in the first column non-recursively. Subfolders have a null ``n_bytes``."""
    spark = folders.sparkSession
    schema = "file_path string, changed_ms long, n_bytes long"
    entries_jdf = folders._jdf.flatMap(
        _create_file_call(spark, "ListFolder"), _create_row_encoder(spark, schema)
    )
    return DataFrame(entries_jdf, spark)


def write_pieces(contents: DataFrame, folder: str) -> DataFrame:
    """Write each task's consecutive (``file``, bytes) rows as per-file pieces and list them."""
    spark = contents.sparkSession
    schema = "file string, piece string, n_bytes long"
    piece_writer = _create_file_call(spark, "WritePieces").into(folder)
    return DataFrame(
        contents._jdf.mapPartitions(piece_writer, _create_row_encoder(spark, schema)),
        spark,
    )


def repartition_for_calls(
    df: DataFrame, n_rows: int, calls_per_task: int | None = None
) -> DataFrame:
    """Repartition by call count (one per row). Sizing by bytes would put all rows in one task."""
    spark = df.sparkSession
    calls_per_task = calls_per_task or CALLS_PER_TASK.of(spark)
    n_tasks = max(spark.sparkContext.defaultParallelism, n_rows // calls_per_task)
    return df.repartition(min(n_tasks, n_rows)) if n_rows > 1 else df


def get_bulk_write_options(folder: Location) -> dict[str, str]:
    """Return Spark writer options that avoid spawning subprocesses for each output file.

    Only local or mounted file systems need them. An existing ``fs.file.impl`` takes precedence.
    """
    hadoop_conf = get_hadoop_conf(folder.spark)
    if folder.scheme != "file" or hadoop_conf.get("fs.file.impl"):
        return {}
    _get_file_call_loader(folder.spark)
    if hadoop_conf.getClassByNameOrNull(_MOUNTED_FILES_CLASS) is None:
        return {}
    return {"fs.file.impl": _MOUNTED_FILES_CLASS, "fs.file.impl.disable.cache": "true"}


def compile_and_load_java(spark: SparkSession, source: str) -> JavaObject:
    """Compile Java source, add its classes to the application, and return their class loader."""
    with _compile_lock:
        loaders = _get_class_loader_cache(spark.sparkContext)
        if source not in loaders:
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(source)
            # Spark serves the JAR to all executors, even ones added later, and deletes it on exit.
            jar = Path(
                SparkFiles.getRootDirectory(), "compiled", f"{uuid.uuid4().hex}.jar"
            )
            jar.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(jar, "x") as archive:
                for class_name, bytecode in compiler.getBytecodes().items():
                    archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
            spark._jsc.addJar(jar.as_uri())
            _add_jar_to_driver(spark, jar)
            loaders[source] = compiler.getClassLoader()
        return loaders[source]


@functools.lru_cache(maxsize=1)
def _get_class_loader_cache(context: SparkContext) -> dict[str, JavaObject]:
    return {}


def _add_jar_to_driver(spark: SparkSession, jar: Path) -> None:
    """Add a JAR to the driver classpath, like ``--jars``, so Hadoop can resolve its classes."""
    loader = get_hadoop_conf(spark).getClassLoader()
    gateway = spark.sparkContext._gateway
    while loader is not None:
        if is_instance_of(
            gateway, loader, "org.apache.spark.util.MutableURLClassLoader"
        ):
            loader.addURL(spark._jvm.java.net.URL(jar.as_uri()))
            return
        loader = loader.getParent()


def _get_file_call_loader(spark: SparkSession) -> JavaObject:
    return compile_and_load_java(
        spark, resources.files(__package__).joinpath("FileCall.java").read_text()
    )


def _create_file_call(spark: SparkSession, call_name: str) -> JavaObject:
    loader = _get_file_call_loader(spark)
    hadoop_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
        get_hadoop_conf(spark)
    )
    file_call = loader.loadClass(f"kithlink.storage.FileCall${call_name}").newInstance()
    return file_call.using(spark._jsc.broadcast(hadoop_conf))


def _parse_java_type(spark: SparkSession, ddl: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.spark.sql.types.DataType").fromDDL(ddl)


def _create_row_encoder(spark: SparkSession, schema: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").row(
        _parse_java_type(spark, schema)
    )
