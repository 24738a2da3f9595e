"""Distribution of the library to executors, for the few steps that run Python code on them."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillroll.filesystem import TemporaryDirectory, create_file_atomically, qualify_path
from tillroll.workspace import get_shared_folder

_distributed_contexts: WeakSet[SparkContext] = WeakSet()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    with _distribution_lock:
        if spark.sparkContext in _distributed_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        temp_dir = TemporaryDirectory(spark, get_shared_folder(spark), "tillroll_code")
        zip_path = qualify_path(spark, f"{temp_dir.path}/tillroll_modules.zip")
        create_file_atomically(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _distributed_contexts.add(spark.sparkContext)
