"""Exact splitting of a text holding several JSON objects one after another.

Spark's JSON parser reads the first value of a text and ignores what follows,
so a log line holding two records would silently lose one.  Lines that are not
one single object, and only those, become one JSON array here, which Spark then
parses itself.  It is parsed a second time with every number as a string, since
parsing loses how a number was written.  All of it is done by Spark
expressions, so no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[ \t\n\r]"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: What comes before the next number outside strings, and that number.
_NUMBER = rf'(?s)\G((?:[^"0-9-]|{_STRING}|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*+)'
#: A text up to the white space between two objects.  Within an object no brace opens right after one that closes.
_BORDER = rf'(?s)\G((?:[^"}}]|{_STRING}|\}}(?!{_SPACE}++\{{))*+\}}{_SPACE}++)(?=\{{)'


def quoted_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings holding them as written."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def with_objects(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the white-space separated JSON objects a text consists of, or NULL if it holds anything else.

    Each is a struct of the object as it is (``plain``) and with its numbers as
    strings (``quoted``).  As in :func:`encore.functions.json.with_only_object`,
    the text's hash behind the objects shows whether all of it was read.
    """
    joined, plain, quoted = f"{name}_joined", f"{name}_plain", f"{name}_quoted"
    end = F.xxhash64(text)
    df = df.withColumn(joined, F.when(F.col(text).rlike(rf"^{_SPACE}*+\{{"), F.regexp_replace(text, _BORDER, "$1,")))
    df = df.withColumn(plain, _array(F.concat(joined, F.lit(","), end.cast("string"))))
    df = df.withColumn(quoted, _array(quoted_numbers(F.col(joined))))
    # Every comma between the objects was put there: others do not separate them.
    objects = F.length(joined) - F.length(text) + 1
    whole = (F.size(plain) == objects + 1) & (F.try_variant_get(F.try_element_at(plain, objects + 1), "$", "bigint") == end)
    both = F.zip_with(F.slice(plain, 1, objects), quoted, lambda p, q: F.struct(p.alias("plain"), q.alias("quoted")))
    return df.withColumn(name, F.when(whole, both)).drop(joined, plain, quoted)


def _array(elements: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), elements, F.lit("]"))), "$", "array<variant>")


def why_not_objects(text: Column) -> Column:
    """What is wrong with a text that :func:`with_objects` finds to hold anything else."""
    return (F.when(text.rlike(rf"^{_SPACE}*+\z"), "no JSON object")
            .when(~text.rlike(rf"^{_SPACE}*+\{{"), "not a JSON object")
            .when(F.try_parse_json(text).isNotNull(), "other text after a JSON object")
            .otherwise("invalid JSON"))
