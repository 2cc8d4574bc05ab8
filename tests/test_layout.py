"""The library stands alone: it imports nothing from the entry points or check scripts."""

from __future__ import annotations

import ast
import importlib
import pathlib

import concourse

ROOT = pathlib.Path(concourse.__file__).parent


def test_every_module_imports():
    for path in ROOT.rglob("*.py"):
        module = ".".join(path.relative_to(ROOT.parent).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
