"""Tests for the overhead of loading a saved ensemble and initializing its scoring kernel."""

import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd

from evenhand.models.kernels import LeafKernel
from evenhand.models.recipe import Recipe
from evenhand.models.stored import Axis, Box, Leaf, TreeModel
from evenhand.sources import files


def test_kernel_is_built_once_across_threads(monkeypatch):
    build_calls = []

    def build_kernel_with_delay(*args):
        build_calls.append(args)
        time.sleep(0.2)
        return LeafKernel(*args)

    monkeypatch.setattr("evenhand.models.stored.LeafKernel", build_kernel_with_delay)
    tree = tuple(map(Leaf, (0.25, 0.75), Box().halves(Axis("x"), 1.0)))
    model = TreeModel(Recipe(("x",), {}), (tree, (Leaf(0.25, Box()),)), boosted=False)
    with ThreadPoolExecutor(4) as pool:
        kernels = list(pool.map(TreeModel.kernel, [model] * 4))
    assert len(build_calls) == 1
    assert list(kernels[0].predict(pd.DataFrame({"x": [0.0, 1.0]}))) == [0.25, 0.5]


def test_read_json_avoids_py4j_bytewise_decoding(spark, tmp_path, monkeypatch):
    document = {"levels": ["a\\n", "b\n\r", '"\\\\', "é\U0001f600"]}
    path = f"{tmp_path}/a.json"
    files.write_json(spark, path, document)
    monkeypatch.delattr("py4j.protocol.decode_bytearray")
    assert files.read_json(spark, path) == document
