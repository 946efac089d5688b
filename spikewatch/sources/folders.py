"""File and folder helpers built on the Hadoop FileSystem API, for any storage Spark can read."""

from __future__ import annotations

from contextlib import closing
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Paths cannot contain NUL, so a list of paths can be passed to and from the JVM as one string.
_SEPARATOR = "\0"


class Entry(NamedTuple):
    """A file or folder in a listing. ``uri`` matches the file path reported by Spark's readers."""

    path: str
    uri: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> str:
        """The path of the parent folder."""
        return self.path.rpartition("/")[0]


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    if not folder:
        raise ValueError("folder must not be empty")
    return "/".join((folder.rstrip("/"), *parts))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme Spark would use."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent folder and its base name."""
    file_system, hadoop_path = _resolve_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    return (hadoop_path.getParent() or hadoop_path).toString(), hadoop_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` has committed."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker, even if the cluster is configured not to write it."""
    touch(spark, join_path(folder, "_SUCCESS"))


def is_write_in_progress(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` is in progress or was interrupted."""
    return exists(spark, join_path(folder, "_temporary"))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is, or directly contains, a non-empty, non-hidden file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    files = (
        status for status in file_system.listStatus(hadoop_path) if status.isFile()
    )
    return any(
        file.getLen() and file.getPath().getName()[0] not in "._" for file in files
    )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under ``folder``; empty if it is missing or deleted concurrently."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    try:
        statuses = (
            file_system.listStatus(hadoop_path)
            if file_system.exists(hadoop_path)
            else []
        )
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            raise
        return []
    return [status.getPath().getName() for status in statuses]


def list_entries(spark: SparkSession, *folders: str) -> list[Entry]:
    """List the direct children of each folder in turn. All folders must be on one file system.

    Each Py4J call is a round trip to the JVM, so the call count is independent of the listing size.
    """
    jvm = spark._jvm
    string_utils = _get_hadoop_class(spark, "util.StringUtils")
    file_system, _ = _resolve_path(spark, folders[0])
    hadoop_paths = string_utils.stringToPath(
        string_utils.getStrings(_SEPARATOR.join(folders), _SEPARATOR)
    )
    status_seq = jvm.scala.Predef.genericWrapArray(file_system.listStatus(hadoop_paths))
    statuses = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(status_seq)
    if statuses.isEmpty():
        return []
    paths, folder_flags, sizes = (
        _map_java_getter(jvm, statuses, "org.apache.hadoop.fs.FileStatus", getter)
        for getter in ("getPath", "isDirectory", "getLen")
    )
    uris = _map_java_getter(jvm, paths, "org.apache.hadoop.fs.Path", "toUri")
    columns = (
        string_utils.join(_SEPARATOR, column)
        for column in (paths, uris, folder_flags, sizes)
    )
    # Some file systems include an empty URI authority. Strip it to match the paths Spark reports.
    return [
        Entry(path, uri.replace(":///", ":/", 1), is_folder == "true", int(size))
        for path, uri, is_folder, size in zip(
            *(column.split(_SEPARATOR) for column in columns)
        )
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not exist."""
    (file_system, source), (_, destination) = _resolve_path(spark, path), _resolve_path(
        spark, target
    )
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file or small folder to the new path ``target``, possibly on another file system."""
    copy_args = (*_resolve_path(spark, path), *_resolve_path(spark, target))
    if not _get_hadoop_class(spark, "fs.FileUtil").copy(
        *copy_args, False, False, _get_hadoop_conf(spark)
    ):
        raise OSError(f"could not copy {path} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _map_java_getter(
    jvm: JVMView, objects: JavaObject, kind: str, getter: str
) -> JavaObject:
    """Call ``getter`` of the class ``kind`` on each element of a Java collection, inside the JVM."""
    results = jvm.java.util.ArrayList(objects)
    results.replaceAll(_get_method_reference(jvm, kind, getter))
    return results


@cache
def _get_method_reference(jvm: JVMView, kind: str, getter: str) -> JavaObject:
    """Build the equivalent of the Java method reference ``kind::getter``."""
    load_class = jvm.py4j.reflection.ReflectionUtil.classForName
    invoke_pkg = jvm.java.lang.invoke
    handle = invoke_pkg.MethodHandles.publicLookup().unreflect(
        load_class(kind).getMethod(getter, None)
    )
    operator_class = load_class("java.util.function.UnaryOperator")
    return invoke_pkg.MethodHandleProxies.asInterfaceInstance(operator_class, handle)


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers, including runtime overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
