"""The library and its tests import without the repository's check folder or entry module."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PROBE = """
import importlib, pkgutil, sys

class Block:
    def find_spec(self, name, path=None, target=None):
        if name.split(".")[0] in ("_checks", "__spark_entry__"):
            raise ImportError(name)
        return None

sys.meta_path.insert(0, Block())
import wardstat
for mod in pkgutil.walk_packages(wardstat.__path__, "wardstat."):
    importlib.import_module(mod.name)
import tests
for mod in pkgutil.iter_modules(tests.__path__, "tests."):
    importlib.import_module(mod.name)
print("ok")
"""


def test_imports_without_check_folder():
    out = subprocess.run([sys.executable, "-c", PROBE], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")
