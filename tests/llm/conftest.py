"""Lets Spark's Python workers import the library, wherever the tests start from."""

import os
import pathlib

os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(pathlib.Path(__file__).parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])])
