"""Lines that jobs print, read from the output of a process of their own."""

import os
import subprocess
import sys
from collections import Counter

import pytest

from tests.conftest import duck
from tests.wire import PEOPLE, decode_people

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from spillway.plans import captures
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
getattr(captures, sys.argv[1])(spark, sys.argv[2])
"""


def printed(job: str, folder: str) -> Counter:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", SCRIPT, job, folder], env={**os.environ, "PYTHONPATH": path},
                          stdout=subprocess.PIPE, stderr=subprocess.STDOUT, timeout=240)
    assert done.returncode == 0, done.stdout[-2000:]
    return Counter(done.stdout.decode("utf-8", "replace").split("\n"))


@pytest.fixture(scope="module")
def messages(small_dir):
    return lambda topic: [v for (v,) in duck(small_dir).execute(f"SELECT value FROM topic_{topic}").fetchall()]


def test_every_line_of_a_topic_is_printed(small_dir, messages):
    lines = [("null" if v is None else v.decode("utf-8", "replace")) for v in messages("processed_data")]
    want = Counter(part for line in lines for part in line.split("\n"))
    assert sum(want.values()) > 100 and not want - printed("console_print", small_dir)


def test_a_sentence_for_every_person_is_printed(small_dir, messages):
    names = [name for _, (name, _) in sorted(PEOPLE.items())]
    people = [dict(zip(names, p)) for p in map(decode_people, messages("people_protobuf")) if p is not None]
    want = Counter(part for p in people for part in f"The Person {p['name']} is adult (job {p['job']})".split("\n"))
    found = printed("people_protobuf_console", small_dir)
    assert want and not want - found
    assert sum(n for line, n in found.items() if line.startswith("The Person ")) == len(people)
