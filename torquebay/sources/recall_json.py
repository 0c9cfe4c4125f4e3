"""Recall JSON documents: tolerant parsing, record extraction and flattening.

A landed recall file holds one JSON document: an envelope whose ``Results`` (or
``results``) array lists the records, a top-level array of records, or one
record object.  Field sets drift between files, so documents are parsed to
``VARIANT`` and flattened to (field, value) entries without a fixed schema.

Everything here is JVM-side: no Python runs per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.functions.rules import plain_number, trim_unicode
from torquebay.session import spread

SIDECAR_SUFFIX = ".metadata.json"
NUMBER_MARK = "\uffff"  # no character, so no text starts with it


def is_sidecar(path: Column) -> Column:
    return path.endswith(SIDECAR_SUFFIX)


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def parse_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``doc`` (VARIANT), ``kind`` and ``skip_reason`` to each file row.

    A file is readable when its whole content is exactly one JSON object or
    array, optionally surrounded by white space.  The content is parsed once, in
    a list in front of its own hash.  Only after a single complete value is the
    hash the second element, so truncated files, empty files and JSON Lines
    (several documents) are told apart from good ones.
    """
    text = F.col(content)
    own_hash = F.xxhash64(text)
    listed_with_hash = F.try_parse_json(F.concat(F.lit('{"k":['), text, F.lit(","), own_hash.cast("string"), F.lit("]}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))  # looked at for unreadable files only
    # documents with only white space between them become a valid list once commas are put there
    listed = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(text, r"([}\]])\s*([{\[])", "$1,$2"), F.lit("]")))
    several = in_array.isNull() & (F.size(_as_array(listed)) > 1)
    out = files.withColumn("__wrapped", listed_with_hash)
    single = F.coalesce(F.try_variant_get(F.col("__wrapped"), "$.k[1]", "bigint") == own_hash, F.lit(False))
    doc = F.when(single, F.variant_get(F.col("__wrapped"), "$.k[0]", "variant"))
    out = out.withColumn("doc", doc)
    # a valid document shows its kind by its first character
    kind = F.when(F.col("doc").isNotNull(), F.when(text.rlike(r"^\s*\{"), F.lit("object")).when(text.rlike(r"^\s*\["), F.lit("array")))
    reason = (F.when(~single,
                     F.when(trim_unicode(text) == "", F.lit("empty"))
                     .when(several, F.lit("several_documents"))
                     .otherwise(F.lit("invalid")))
              .when(kind.isNull(), F.lit("invalid")))
    return (out.withColumn("kind", kind).withColumn("skip_reason", reason)
            .withColumn("doc", F.when(kind.isNotNull(), F.col("doc")))
            .drop("__wrapped"))


def envelope_records(doc: Column) -> Column:
    """The ``Results`` array of an object, else its ``results`` array (null if neither)."""
    return F.coalesce(*[F.try_variant_get(doc, f"$.{name}", "array<variant>") for name in ("Results", "results")])


def document_records(doc: Column, kind: Column) -> Column:
    """Records of a document: the envelope array, else the object itself; a top-level array's elements."""
    return (F.when(kind == "array", _as_array(doc))
            .when(kind == "object", F.coalesce(envelope_records(doc), F.array(doc))))


def envelope_record_count(doc: Column, kind: Column) -> Column:
    """Length of a top-level array, or of an object's Results/results array; 0 otherwise."""
    return F.coalesce(
        F.when(kind == "array", F.size(_as_array(doc)))
        .when(kind == "object", F.size(envelope_records(doc))),
        F.lit(0))


def results_count(doc: Column, kind: Column) -> Column:
    """Length of an object's Results/results array; 0 without one and for a top-level array."""
    return F.coalesce(F.when(kind == "object", F.size(envelope_records(doc))), F.lit(0))


def object_levels(value: Column) -> Column:
    """How deep objects are nested in a value, itself included: from the braces outside strings of its JSON text."""
    unquoted = F.regexp_replace(F.regexp_replace(F.to_json(value), r"\\.", ""), r'"[^"]*+"', "")
    braces = F.regexp_replace(unquoted, r"[^{}]++", "")
    return F.aggregate(F.split(braces, ""), F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda a, c: F.struct(
        (a["now"] + F.when(c == "{", 1).when(c == "}", -1).otherwise(0)).alias("now"),
        F.greatest(a["most"], a["now"] + F.when(c == "{", 1).otherwise(0)).alias("most")), lambda a: a["most"])


def readable_documents(files: DataFrame) -> DataFrame:
    """Parsed documents of non-sidecar files that hold exactly one object or array."""
    parsed = parse_documents(spread(files).where(~is_sidecar(F.col("file_path"))))
    return parsed.where(F.col("kind").isNotNull())


def explode_records(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record with its 0-based position in its file (``record_pos``, ``record``)."""
    keep = keep if keep is not None else [c for c in docs.columns if c not in ("doc", "content", "kind", "skip_reason")]
    return docs.select(*keep, F.posexplode(document_records(F.col("doc"), F.col("kind"))).alias("record_pos", "record"))


def file_records(files: DataFrame, keep: list[str] | None = None, as_written: bool = False) -> DataFrame:
    """Records of the readable files, as :func:`explode_records` gives them.

    An unreadable file has no document and so no records; filtering such files out
    first would parse every file once more.  ``as_written`` keeps the spelling of
    numbers, for :func:`written_text`.
    """
    docs = parse_documents(spread(files).where(~is_sidecar(F.col("file_path"))))
    if as_written:
        docs = docs.withColumn("doc", F.when(F.col("kind").isNotNull(), F.parse_json(mark_numbers(F.col("content")))))
    return explode_records(docs, keep)


def _is_object(v: Column) -> Column:
    return _variant_type(v).startswith("OBJECT")


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def entries_of(record: Column) -> Column:
    """A record's fields as ``array<struct<key, value VARIANT>>``.

    Nested objects become ``parent.child`` keys, as deep as the record nests them;
    arrays stay values.  A record that is not an object has no entries.
    """
    kind = "array<struct<key:string,value:variant>>"
    is_nested = lambda e: F.coalesce(_is_object(e["value"]), F.lit(False))

    def expand(entries: Column) -> Column:
        nested = F.flatten(F.transform(F.filter(entries, is_nested), lambda e: F.transform(
            F.map_entries(_as_object(e["value"])),
            lambda c: F.struct(F.concat(e["key"], F.lit("."), c["key"]).alias("key"), c["value"].alias("value")))))
        return F.concat(F.filter(entries, lambda e: ~is_nested(e)), nested).cast(kind)

    def expanded(top: Column) -> Column:
        levels = F.array_max(F.transform(F.filter(top, is_nested), lambda e: object_levels(e["value"])))
        return F.aggregate(F.array_repeat(F.lit(0), F.coalesce(levels, F.lit(0))), top, lambda entries, _: expand(entries))

    return once(F.coalesce(F.map_entries(_as_object(record)), F.array()).cast(kind), expanded)


def record_entries(records: DataFrame) -> DataFrame:
    """Add ``entries``, the fields of ``record`` as :func:`entries_of` gives them."""
    return records.withColumn("entries", entries_of(F.col("record")))


def value_text(v: Column) -> Column:
    """A field value as text: strings without quotes, other values as their JSON text, null for null."""
    return (F.when(F.is_variant_null(v) | v.isNull(), F.lit(None).cast("string"))
            .when(_variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def is_json_number(v: Column) -> Column:
    return _variant_type(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def text_entries(record: Column) -> Column:
    """The fields of :func:`entries_of` with each value as its :func:`value_text`.

    All fields are read as text at once, which is much cheaper than one by one;
    only a record with objects inside its nested objects is taken apart step by step.
    """
    kind = "array<struct<key:string,value:string>>"
    may_nest = lambda e: F.coalesce(e["value"].startswith("{"), F.lit(False))

    def opened(e: Column, fields: Column) -> Column:
        inner = F.transform(F.map_entries(fields), lambda c: F.struct(
            F.concat(e["key"], F.lit("."), c["key"]).alias("key"), c["value"].alias("value")))
        return F.coalesce(inner, F.array(e))  # text that only looks like an object stays

    def expanded(top: Column) -> Column:
        objects = F.try_variant_get(record, "$", "map<string,map<string,string>>")
        nested = F.flatten(F.transform(F.filter(top, may_nest), lambda e: opened(e, objects[e["key"]])))
        return F.concat(F.filter(top, lambda e: ~may_nest(e)), nested).cast(kind)

    stepwise = F.transform(entries_of(record), lambda e: F.struct(e["key"].alias("key"), value_text(e["value"]).alias("value")))
    top = F.coalesce(F.map_entries(F.try_variant_get(record, "$", "map<string,string>")), F.array()).cast(kind)
    return once(once(top, expanded), lambda entries: F.when(F.exists(entries, may_nest), stepwise).otherwise(entries))


def value_number(v: Column) -> Column:
    """A JSON number keeps its value; text is a number when, trimmed, it is a plain decimal."""
    return (F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))
            .when(_variant_type(v) == "STRING", plain_number(F.try_variant_get(v, "$", "string"))))


def flatten_fields(files: DataFrame) -> DataFrame:
    """Long form of every readable record: file_path, record_pos, field (as written), value (variant)."""
    entries = record_entries(file_records(files, keep=["file_path"]))
    return entries.select("file_path", F.col("record_pos").cast("int").alias("record_pos"),
                          F.inline("entries")).withColumnRenamed("key", "field")


def mark_numbers(content: Column) -> Column:
    """A valid JSON text with every number as a string that starts with ``NUMBER_MARK``.

    A parsed number loses its spelling (``4.50`` becomes ``4.5``); as text it keeps it.
    """
    # escaped backslashes and quotes become control characters, which valid JSON never holds as they are
    plain = F.replace(F.replace(content, F.lit("\\\\"), F.lit("\x03")), F.lit('\\"'), F.lit("\x04"))
    # from one match to the next: anything but strings and numbers, then a string, then a number
    tokens = F.regexp_replace(plain, r'\G([^"0-9-]*+(?:"[^"]*+")?+)(-?[0-9][0-9.eE+-]*+)?+', "$1\x01$2\x02")
    marked = F.replace(F.replace(F.replace(tokens, F.lit("\x01\x02"), F.lit("")), F.lit("\x01"), F.lit('"' + NUMBER_MARK)),
                       F.lit("\x02"), F.lit('"'))
    return F.replace(F.replace(marked, F.lit("\x04"), F.lit('\\"')), F.lit("\x03"), F.lit("\\\\"))


def written_records(files: DataFrame) -> DataFrame:
    """``file_path, record_pos, entries`` of every readable record, for :func:`written_text`."""
    return record_entries(file_records(files, keep=["file_path"], as_written=True)).select(
        "file_path", F.col("record_pos").cast("int").alias("record_pos"), "entries")


def written_text(v: Column) -> Column:
    """Text of a value of :func:`written_records`: strings without quotes, numbers as written, null for null."""
    text = F.try_variant_get(v, "$", "string")
    return (F.when(F.is_variant_null(v) | v.isNull(), F.lit(None).cast("string"))
            .when(_variant_type(v) == "STRING", F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text))
            .otherwise(F.regexp_replace(F.to_json(v), f'"{NUMBER_MARK}([^"]*+)"', "$1")))


def read_recall_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed recall files into table form: file_path, modified_at, content.

    All files below ``root`` are read whole (one document per file), including
    files outside ``year=`` folders; partition columns are not inferred.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
           .text(root, wholetext=True))
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("value").alias("content"))


def trimmed_text(v: Column) -> Column:
    return trim_unicode(value_text(v))
