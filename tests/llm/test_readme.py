"""Test that the example in the package README runs unmodified."""

import re
from collections import Counter
from pathlib import Path

from tests.llm.support import make_documents, generate_text
from tidemark import llm


def test_readme_example_runs(spark):
    texts = {n: generate_text(n % 8, 20) for n in range(12)}
    namespace = {"docs": make_documents(spark, texts, source=["books", "web"] * 6)}
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert Counter(row.source for row in namespace["mixed"].collect()) == {
        "books": 6,
        "web": 2,
    }
