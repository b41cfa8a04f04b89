"""Make this package importable by Python workers on the executors.

Jobs that run Python on executors (grouped state functions) pickle functions
by reference to this package, so executors must be able to import it. When
the package is not installed on the cluster, it is zipped once per
application into the shared checkpoint folder and shipped with
``SparkContext.addPyFile``. Set ``spark.crashlens.installed=true`` when the
package is installed on every node.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from crashlens.sources.storage import run_dir

_SHIPPED: set[str] = set()


def package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or sc.getConf().get("spark.crashlens.installed", "false") == "true":
        return
    path = f"{run_dir(spark, 'package')}/crashlens.zip"
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(target)
    try:
        out.write(bytearray(package_zip()))
    finally:
        out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)
