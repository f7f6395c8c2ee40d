"""Tests that the Python examples in the README run unmodified."""

import re
from pathlib import Path

from tidemark import Outcome
from tidemark.plans.orders import read_table

README = Path(__file__).parent.parent / "README.md"


def test_readme_examples_run(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    orders_df = read_table(spark, data_dir, "source_orders").filter("is_deleted < 2")
    namespace = {
        "spark": spark,
        "home": tmp_path,
        "data_dir": data_dir,
        "orders": orders_df,
    }
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert namespace["report"].outcome is Outcome.OK
