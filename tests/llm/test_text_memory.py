"""Tasks hold texts as Arrow columns and little beside them. The texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.util import PythonEvalType

from rainfare.llm.factorization_toxicity import fit, with_toxicity
from rainfare.llm.personal_data import N_CLASSES, redact
from rainfare.llm.sequence_tagger import SequenceTagger
from rainfare.llm.text_bytes import CHUNK_BYTES, powers
from tests.llm.test_operators import docs_of


def test_hash_powers_cover_one_chunk_and_not_two():
    assert CHUNK_BYTES < len(powers(CHUNK_BYTES + 1)[0]) < 2 * CHUNK_BYTES


@pytest.mark.parametrize("step", ["toxicity", "redacted"])
def test_texts_reach_python_as_arrow_columns(spark, capsys, step):
    docs = docs_of(spark, ["call 1", None, ""])
    none = np.empty(0, int)
    (with_toxicity(docs, fit(none, none, none)) if step == "toxicity" else redact(docs, SequenceTagger(N_CLASSES, 5))).explain()
    line = next(x for x in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in x)
    assert line.endswith(f" {PythonEvalType.SQL_SCALAR_ARROW_UDF}")
