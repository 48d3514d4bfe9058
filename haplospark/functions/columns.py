"""Column expressions shared by the readers and operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags of the five header rows of a phased genotype file (pedigree, id,
# father, mother, gender); every other line is a marker line.
HEADER_TAGS = ("P", "I", "fID", "mID", "C")

# Tokens that mark an HLA allele as present or absent on a haplotype.
ALLELE_PRESENT = "T"
ALLELE_ABSENT = "A"

# Two-field resolution of an HLA allele name: "HLA_", the gene and first field,
# a colon and the second field; HLA_A_01:01:02 becomes HLA_A_01:01.
TWO_FIELD_PATTERN = r"HLA_[A-Za-z0-9_]*:[0-9]*"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """Drop one trailing carriage return; lines without one pass through untouched."""
    c = col(line)
    return F.when(c.endswith("\r"), F.regexp_replace(c, "\r\\z", "")).otherwise(c)


def chrom_name(chrom: str | Column) -> Column:
    """Chromosome without a leading 'chr', so '6' and 'chr6' compare equal."""
    return F.regexp_replace(col(chrom), "^chr", "")


def id_fields(variant_id: str | Column) -> Column:
    return F.split(col(variant_id), ":")


def id_field(variant_id: str | Column, n: int) -> Column:
    """Field ``n`` (1-based) of a ``chr:pos:ref:alt`` id, NULL if it does not exist."""
    return F.get(id_fields(variant_id), n - 1)


def n_id_fields(variant_id: str | Column) -> Column:
    return F.size(id_fields(variant_id))


def is_snv_id(variant_id: str | Column) -> Column:
    """The id has at least four ':' fields and one-letter REF and ALT (fields 3 and 4)."""
    v = col(variant_id)
    return ((n_id_fields(v) >= 4)
            & (F.length(id_field(v, 3)) == 1)
            & (F.length(id_field(v, 4)) == 1))


def is_four_field_id(variant_id: str | Column) -> Column:
    return n_id_fields(variant_id) == 4


def encode_token(token: str | Column, ref: str | Column, alt: str | Column) -> Column:
    """0 for REF, 1 for ALT, NULL for anything else (missing '0', '?', other letters)."""
    t = col(token)
    return (F.when(t == col(ref), F.lit(0))
            .when(t == col(alt), F.lit(1))
            .cast("tinyint"))


def two_field_label(label: str | Column) -> Column:
    """First two-field match in an allele name, NULL when there is none."""
    return F.regexp_substr(col(label), F.lit(TWO_FIELD_PATTERN))


def unordered_pair_equal(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
    """{a1, a2} == {b1, b2} as unordered pairs (swapped order matches)."""
    return (F.least(a1, a2) == F.least(b1, b2)) & (F.greatest(a1, a2) == F.greatest(b1, b2))


def file_of_chromosome(file: str | Column, chrom: str) -> Column:
    """The file name names chromosome ``chrom`` (``..._chr6.bgl.phased``, ``cohort_chr6.bim``)."""
    return col(file).rlike(rf"(^|[^0-9A-Za-z])chr{chrom}\.[^/]*$")
