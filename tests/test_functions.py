"""Test scalar expressions on boundary values."""

import random

import pytest
from busbar.functions.literals import array_literal, text_literal

NAN, INFINITY = float("nan"), float("inf")


def test_literals_preserve_special_characters(spark):
    text = 'it\'s \\ \\n \n "quoted" ${spark.master} 100% Ø'
    assert tuple(
        spark.range(1).selectExpr(text_literal(text), array_literal([text])).first()
    ) == (text, [text])
