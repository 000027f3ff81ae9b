"""Image enrichment: message ids from file names, detector runs, relevance.

Scoring stored detections (class confidence, medical relevance) uses
higher-order array functions inside the JVM.  Only ``detect_objects`` runs
Python: the caller's detector is built once per task and applied to Arrow
batches of image bytes in ``mapInPandas``; a failing image yields an empty
box list and an error message instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse import lexicons
from rxpulse.functions import dates, paths
from rxpulse.sources.tables import stored

BOX_TYPE = "array<struct<bbox:array<double>,confidence:double,class_id:int,class_name:string>>"


def is_image(path: Column) -> Column:
    """Whether the path ends in an image extension, in any case."""
    return paths.has_extension(path, lexicons.IMAGE_EXTENSIONS, case_sensitive=False)


def message_id(path: Column) -> Column:
    """The message an image belongs to: its file stem when that is all digits, else NULL."""
    return paths.digits_to_long(paths.file_stem(path))


def image_message_ids(images: DataFrame) -> DataFrame:
    """Per image file (jpg, jpeg, png, gif in any case): stem, message id, folders."""
    p = F.col("path")
    mid = message_id(p)
    return images.where(is_image(p)).select(
        "path", paths.file_stem(p).alias("stem"), mid.alias("message_id"), mid.isNull().alias("skipped"),
        paths.parent_folder(p).alias("channel_name"),
        paths.folder_date(p).alias("scrape_date"))


def class_confidence(boxes: Column) -> Column:
    """Map of class name to mean confidence of its boxes; NULL names left out."""
    named = F.filter(F.coalesce(boxes, F.array().cast(BOX_TYPE)), lambda b: b["class_name"].isNotNull())
    names = F.array_distinct(F.transform(named, lambda b: b["class_name"]))

    def mean_of(name):
        same = F.filter(named, lambda b: b["class_name"] == name)
        total = F.aggregate(same, F.lit(0.0), lambda acc, b: acc + b["confidence"])
        return total / F.size(same)

    return F.map_from_arrays(names, F.transform(names, mean_of))


def _weights_map() -> Column:
    items = []
    for name, weight in lexicons.OBJECT_WEIGHTS.items():
        items += [F.lit(name), F.lit(weight)]
    return F.create_map(*items)


def medical_objects(boxes: Column, weights: Column | None = None) -> Column:
    """Boxes of weighted classes, in detection order, with relevance = weight x confidence."""
    w = weights if weights is not None else _weights_map()
    weighted = F.filter(F.coalesce(boxes, F.array().cast(BOX_TYPE)),
                        lambda b: F.try_element_at(w, b["class_name"]).isNotNull())
    return F.transform(weighted, lambda b: F.struct(
        b["class_name"].alias("object"), b["confidence"].alias("confidence"),
        (F.try_element_at(w, b["class_name"]) * b["confidence"]).alias("relevance_score")))


def medical_score(objects: Column) -> Column:
    """Mean relevance over weighted boxes; 0.0 when there are none."""
    total = F.aggregate(objects, F.lit(0.0), lambda acc, o: acc + o["relevance_score"])
    return F.when(F.size(objects) > 0, total / F.size(objects)).otherwise(F.lit(0.0))


def image_class_confidence(detections: DataFrame) -> DataFrame:
    """Per stored detection row: mean confidence per class and the box count."""
    boxes = F.col("detection_results")
    return detections.select(
        "id", "message_id", "image_path", class_confidence(boxes).alias("confidence_scores"),
        F.when(boxes.isNull(), F.lit(0)).otherwise(F.size(boxes)).alias("total_detections"))


def image_medical_relevance(detections: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per stored detection row: weighted medical score, objects and flag."""
    scored = detections.select("id", "message_id",
                               medical_objects(F.col("detection_results")).alias("medical_objects"))
    return scored.select("id", "message_id", medical_score(F.col("medical_objects")).alias("medical_score"),
                         "medical_objects").withColumn(
        "is_medical_content", F.col("medical_score") > threshold)


def detect_objects(images: DataFrame, detector_factory: Callable[[], Callable[[bytes], list]],
                   threshold: float = 0.5) -> DataFrame:
    """Run the caller's detector over the bytes in ``content`` as a distributed batch job.

    The other columns come back beside ``detection_results``,
    ``total_detections`` and ``error``; the bytes do not.

    ``detector_factory()`` is called once per task (a failure there aborts
    the job); the detector maps image bytes to a list of
    ``(bbox, confidence, class_id, class_name)`` tuples or dicts.  Boxes with
    ``confidence > threshold`` are kept in detector order.
    """
    kept = images.drop("content")

    def run(batches: Iterator) -> Iterator:
        detect = detector_factory()
        for batch in batches:
            out_boxes, totals, errors = [], [], []
            for content in batch["content"]:
                try:
                    found = []
                    for box in detect(bytes(content) if content is not None else b""):
                        if isinstance(box, dict):
                            bbox, conf, cid, cname = (box["bbox"], box["confidence"],
                                                      box["class_id"], box["class_name"])
                        else:
                            bbox, conf, cid, cname = box
                        if conf is not None and conf > threshold:
                            found.append({"bbox": [float(v) for v in bbox], "confidence": float(conf),
                                          "class_id": None if cid is None else int(cid),
                                          "class_name": cname})
                    out_boxes.append(found)
                    totals.append(len(found))
                    errors.append(None)
                except Exception as exc:
                    out_boxes.append([])
                    totals.append(0)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch.drop(columns="content").assign(
                detection_results=out_boxes, total_detections=totals, error=errors)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return images.select(*kept.columns, "content").mapInPandas(
        run, ", ".join([*fields, f"detection_results {BOX_TYPE}", "total_detections int", "error string"]))


def detect_in_distinct(images: DataFrame, detector_factory: Callable[[], Callable[[bytes], list]],
                       threshold: float = 0.5) -> DataFrame:
    """As ``detect_objects``, but files with equal bytes go to the detector once and share its result.

    Files are told apart by a digest of their bytes.  Only digests and the other
    columns are shuffled: the files to look at are chosen by path and read again.
    """
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256)
    marked = images.withColumn("_digest", digest)
    files = stored(marked.drop("content"), "image-digests")
    first = files.groupBy("_digest").agg(F.min("path").alias("path"))
    found = detect_objects(marked.select("path", "_digest", "content").join(first, ["path", "_digest"]), detector_factory, threshold)
    # A row given twice was looked at twice.
    results = stored(found.drop("path"), "image-results").dropDuplicates(["_digest"])
    return files.join(results, "_digest").drop("_digest")


def pending_images(images: DataFrame, detections: DataFrame) -> DataFrame:
    """Image files with no stored result ('new') or changed after the last one ('changed')."""
    ids = (image_message_ids(images.select("path")).where(~F.col("skipped"))
           .select("path", "message_id"))
    files = ids.join(images.select("path", "modified_at"), "path")
    last = (detections.where(F.col("message_id").isNotNull())
            .groupBy("message_id").agg(F.max("processed_at").alias("_last"), F.count(F.lit(1)).alias("_n")))
    joined = files.join(last, "message_id", "left")
    reason = (F.when(F.col("_n").isNull(), F.lit("new"))
              .when(F.col("modified_at") > F.col("_last"), F.lit("changed")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("path", "message_id", "reason")


def medical_analysis(found: DataFrame, run_ts, threshold: float = 0.5) -> DataFrame:
    """Detector results with class confidences, medical score, medical objects and flag.

    ``found`` comes from ``detect_objects``; ``path`` is returned as ``image_path``.
    """
    scored = found.withColumn("medical_objects", medical_objects(F.col("detection_results"))).withColumn(
        "medical_score", medical_score(F.col("medical_objects")))
    own = [c for c in found.columns if c not in ("path", "detection_results", "total_detections", "error")]
    return scored.select(
        *own, F.col("path").alias("image_path"), "detection_results", "total_detections",
        class_confidence(F.col("detection_results")).alias("confidence_scores"), "medical_score", "medical_objects",
        (F.col("medical_score") > threshold).alias("is_medical_content"), "error",
        dates.ntz_literal(run_ts).alias("processed_at"))
