"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Metadata-only file system operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._conf = self._context._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves the same way on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, unescaped as Spark readers and writers expect."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def split(self, path: str) -> tuple[str, str]:
        """Split `path` into its parent directory and base name."""
        fs, hadoop_path = self._resolve(path)
        hadoop_path = fs.makeQualified(hadoop_path)
        return hadoop_path.getParent().toString(), hadoop_path.getName()

    def names(self, directory: str) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is an existing directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, False).close()

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file to `target`, overwriting any existing file."""
        fs, target_path = self._resolve(target)
        fs.mkdirs(target_path.getParent())
        if fs.getUri().getScheme() == "file":
            # Other rename APIs leave the old file's stale checksum next to the new file.
            local_fs = self._hadoop.LocalFileSystem()
            local_fs.initialize(fs.getUri(), self._conf)
            if local_fs.rename(self._hadoop.Path(source), target_path):
                return
        options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        file_context.rename(self._hadoop.Path(source), target_path, options)

    def new_temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary directory under `parent`."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(path, fs, hadoop_path)


class TemporaryFolder:
    """A directory created by this run, deleted when its `with` block or the application exits."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._location = hadoop_path

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
