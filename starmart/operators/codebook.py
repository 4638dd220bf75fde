"""Dictionary-encodes long, frequently repeated strings to reduce shuffle size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    isnull,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from starmart.operators.frames import literal_frame

_CODES = "_codes"
_CODE_BITS = 12
_MAX_ENCODED_COLUMNS = 63 // _CODE_BITS
_MAX_TEXT_BYTES = 255
_SAMPLE_FRACTION = 0.02


class DictionaryEncoder:
    """Maps the few thousand most frequent strings in the given ``columns`` of ``df`` to integer codes.

    The dictionary is built from a sample. Other strings are left unencoded, so sampling affects only shuffle size.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        if len(columns) > _MAX_ENCODED_COLUMNS:
            raise ValueError(
                f"a codebook covers at most {_MAX_ENCODED_COLUMNS} columns"
            )
        self._columns = list(columns)
        self._texts = _collect_frequent_strings(df.select(*columns)) if columns else []

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace strings found in the dictionary with null and bit-pack their codes into one extra column."""
        if not self._texts:
            return df
        dictionary = literal_frame(
            df.sparkSession,
            enumerate(self._texts, start=1),
            "_code bigint, _text string",
        )
        packed = df.withColumn(_CODES, lit(0).cast("long"))
        for index, name in enumerate(self._columns):
            codes = col(_CODES) + shiftleft(
                coalesce("_code", lit(0)), index * _CODE_BITS
            )
            packed = packed.join(
                broadcast(dictionary.toDF("_code", name)), name, "left"
            )
            packed = packed.withColumns(
                {_CODES: codes, name: when(isnull("_code"), col(name))}
            ).drop("_code")
        return packed.select(*df.columns, _CODES)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the strings encoded by ``pack`` and drop the code column."""
        if not self._texts:
            return df
        dictionary = from_json(lit(json.dumps([None, *self._texts])), "array<string>")

        def decode_column(index: int) -> Column:
            code = shiftright(_CODES, index * _CODE_BITS).bitwiseAND(
                (1 << _CODE_BITS) - 1
            )
            return get(dictionary, code.cast("int"))

        decoded_cols = {
            name: coalesce(name, decode_column(index))
            for index, name in enumerate(self._columns)
        }
        return df.withColumns(decoded_cols).drop(_CODES)


def _collect_frequent_strings(df: DataFrame) -> list[str]:
    sample = df.sample(_SAMPLE_FRACTION, seed=0).select(
        explode(array(*df.columns)).alias("text")
    )
    counts = (
        sample.filter(octet_length("text") <= _MAX_TEXT_BYTES)
        .groupBy("text")
        .count()
        .filter("count > 1")
    )
    return [
        row.text
        for row in counts.orderBy(desc("count"), "text")
        .limit((1 << _CODE_BITS) - 1)
        .collect()
    ]
