"""Array expressions over an image's detections.

A detection is ``struct<class_id int, class string, confidence double, bbox array<double>>``
and an image carries them as an array in detector order. Everything here is a
higher-order function evaluated inside the JVM, so enrichment needs no shuffle and
no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETECTION_TYPE = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
    ]
)
DETECTIONS_TYPE = T.ArrayType(DETECTION_TYPE)

# Detector confidence a detection must exceed to be kept.
DEFAULT_CONFIDENCE_THRESHOLD = 0.25
# Classes that make an image show a product.
PRODUCT_CLASSES = ("bottle", "box", "package", "container")
# Class that makes an image show a person.
PERSON_CLASS = "person"
# Classes that mark an image as showing medical or pharmacy objects.
MEDICAL_CLASSES = ("pill", "capsule", "tablet", "bottle", "syringe", "bandage", "glove", "mask")
# How many detections the top-objects list keeps.
TOP_OBJECTS = 5


def keep_confident(detections: Column, threshold: float = DEFAULT_CONFIDENCE_THRESHOLD) -> Column:
    """Detections with confidence strictly above ``threshold``, in order; NULL confidence dropped."""
    return F.filter(detections, lambda d: F.coalesce(d["confidence"] > F.lit(threshold), F.lit(False)))


def _any_class_in(detections: Column, classes: Sequence[str]) -> Column:
    return F.coalesce(
        F.exists(detections, lambda d: F.coalesce(d["class"].isin(list(classes)), F.lit(False))),
        F.lit(False),
    )


def image_category(
    detections: Column,
    product_classes: Sequence[str] = PRODUCT_CLASSES,
    person_class: str = PERSON_CLASS,
) -> Column:
    """``promotional`` (person and product), ``product_display``, ``lifestyle`` or ``other``."""
    product = _any_class_in(detections, product_classes)
    person = _any_class_in(detections, [person_class])
    return (
        F.when(person & product, F.lit("promotional"))
        .when(product, F.lit("product_display"))
        .when(person, F.lit("lifestyle"))
        .otherwise(F.lit("other"))
    )


def has_medical_object(detections: Column, classes: Sequence[str] = MEDICAL_CLASSES) -> Column:
    """True when any detection's class is a medical class; never NULL."""
    return _any_class_in(detections, classes)


def detected_classes(detections: Column) -> Column:
    """Non-NULL classes of the detections, in order, with repeats."""
    return F.filter(F.transform(detections, lambda d: d["class"]), lambda c: c.isNotNull())


def class_counts(detections: Column) -> Column:
    """``map<string,int>`` from each non-NULL class to its number of detections."""
    classes = detected_classes(detections)
    return F.map_from_entries(
        F.transform(
            F.array_distinct(classes),
            lambda c: F.struct(c.alias("key"), F.size(F.filter(classes, lambda x: x == c)).alias("value")),
        )
    )


def top_detections(detections: Column, k: int = TOP_OBJECTS) -> Column:
    """The ``k`` most confident detections; equal confidences keep detector order."""
    ranked = F.transform(
        detections,
        lambda d, i: F.struct((-d["confidence"]).alias("neg_confidence"), i.alias("position"), d.alias("detection")),
    )
    return F.slice(F.transform(F.array_sort(ranked), lambda r: r["detection"]), 1, k)


def distinct_classes(detections: Column) -> Column:
    """Distinct non-NULL classes in ascending binary order."""
    return F.array_sort(F.array_distinct(detected_classes(detections)))


def category_label(category: Column) -> Column:
    """Readable label of an image category."""
    return (
        F.when(category == "promotional", F.lit("Promotional (Person + Product)"))
        .when(category == "product_display", F.lit("Product Display"))
        .when(category == "lifestyle", F.lit("Lifestyle (Person Only)"))
        .otherwise(F.lit("Other"))
    )


def medical_label(is_medical: Column) -> Column:
    """``Medical`` when the flag is true, else ``Non-Medical``."""
    return F.when(F.coalesce(is_medical, F.lit(False)), F.lit("Medical")).otherwise(F.lit("Non-Medical"))
