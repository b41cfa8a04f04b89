"""The package definition lists what the library imports."""

import ast
import sys
import tomllib
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent
#: Packages whose import name differs from their own, or that come with another.
NAMES = {"yaml": "pyyaml", "py4j": "pyspark"}


def imported(files):
    names = set()
    for f in files:
        for node in ast.walk(ast.parse(f.read_text())):
            if isinstance(node, ast.Import):
                names |= {a.name.split(".")[0] for a in node.names}
            elif isinstance(node, ast.ImportFrom) and not node.level:
                names.add(node.module.split(".")[0])
    return {NAMES.get(n, n) for n in names - sys.stdlib_module_names - {"crashlens"}}


def test_every_imported_package_is_listed():
    project = tomllib.loads((ROOT / "pyproject.toml").read_text())["project"]
    plain = lambda listed: {n.split(">")[0].lower() for n in listed}
    files = list((ROOT / "crashlens").rglob("*.py"))
    corpus = [f for f in files if "llm" in f.parts]
    needed = plain(project["dependencies"])
    assert imported(f for f in files if f not in corpus) <= needed
    assert imported(corpus) <= needed | plain(project["optional-dependencies"]["corpus"])
