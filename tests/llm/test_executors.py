"""Operators run on executors that do not have the package; the texts are made up for the test."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession

# Workers start in another folder and do not get the search path of this process.
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.executorEnv.PYTHONPATH", sys.argv[2]).config("spark.python.use.daemon", "false")
         .config("spark.checkpoint.dir", os.getcwd()).getOrCreate())
sys.path.insert(0, sys.argv[1])
from botscope.llm import bit_planes, contamination, suffix_tree

def found(batches):
    import importlib.util
    import pyarrow as pa
    for b in batches:
        yield pa.RecordBatch.from_pydict({"here": [importlib.util.find_spec("botscope") is not None]})

assert not spark.range(1).mapInArrow(found, "here boolean").first()[0], "the package is on the executors"
docs = spark.createDataFrame([(i, "one two three four five six seven. eight nine ten") for i in range(20)], "doc_id long, text string")
assert contamination.find_leaks(docs, docs.limit(1).selectExpr("doc_id AS item_id", "text")).count() == 20
assert suffix_tree.score_texts(docs, docs).count() == 20
files = bit_planes.write_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
assert bit_planes.read_token_ids(files).count() == 20
print("all ran")
"""


def test_operators_need_no_package_on_executors():
    import pyspark

    repository, folder = Path(__file__).parents[2], tempfile.mkdtemp(prefix="executors-")
    script = Path(folder, "job.py")
    script.write_text(SCRIPT)
    spark_home = str(Path(pyspark.__file__).parents[1])
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script), str(repository), spark_home], cwd=folder, env=clean, capture_output=True, text=True, timeout=600
    )
    assert "all ran" in done.stdout, done.stderr[-3000:]
