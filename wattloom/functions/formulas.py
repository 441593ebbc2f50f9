"""Compile Spark SQL arithmetic formulas over named inputs into column expressions."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, when

from wattloom.functions.numeric import snap_to_zero

# Allowlist of tokens besides inputs, numbers and operators. None of these reads data or raises a runtime error.
ALLOWED_KEYWORDS = set(
    "abs sign least greatest sqrt pow exp ln log10 sin cos tanh pi try_divide if and or not".split()
)

_NUMBER_PATTERN = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_TOKEN_PATTERN = re.compile(
    rf"(?P<over>/\s*)?(?P<number>{_NUMBER_PATTERN})|(?P<word>\w+)|--|[^\s+\-*(),<>=!]"
)


@dataclass(frozen=True)
class Formula:
    """An expression over ``input_names``, such as ``least(1, 0.8 * occupancy)``. Numeric literals are doubles.

    Registries are edited by hand, so formulas are restricted to arithmetic that can't fail a job: the divisor of
    ``/`` must be a nonzero literal, and any other division must use ``try_divide(a, b)``.
    """

    text: str
    input_names: tuple[str, ...]

    def over(self, array_column: str) -> Column:
        """Evaluate the formula on the inputs in an array column. Undefined or non-finite results are null."""

        def translate_token(token: re.Match) -> str:
            if token["number"] and (float(token["number"]) or not token["over"]):
                return f"{token[0]}D "
            if token[0] in self.input_names:
                return f"({array_column}[{self.input_names.index(token[0])}])"
            if token[0].lower() in ALLOWED_KEYWORDS:
                return token[0]
            raise ValueError(
                f"{token[0]!r} may not stand at place {token.start() + 1} of {self.text!r}."
            )

        value = expr(_TOKEN_PATTERN.sub(translate_token, self.text)).cast("double")
        return when(F.abs(value) < math.inf, snap_to_zero(value))

    def flaw(self, spark: SparkSession) -> str | None:
        """Return the compilation error message, or None if the formula is valid."""
        try:
            spark.range(0).select(array(lit(0.0)).alias("inputs")).select(
                self.over("inputs")
            )
        except (ValueError, AnalysisException) as error:
            return str(error).strip().splitlines()[0]
        return None
