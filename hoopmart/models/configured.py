"""Resolve the models set in the Spark session config, each specified as ``module:attribute``."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import SparkSession

from hoopmart.models.chat import ChatModel
from hoopmart.models.embedding import EmbeddingModel
from hoopmart.models.offline import HASHING_MODEL, quote_best_match

EMBEDDING_MODEL_SETTING = "spark.hoopmart.embeddingModel"
CHAT_MODEL_SETTING = "spark.hoopmart.chatModel"


def get_embedding_model(spark: SparkSession) -> EmbeddingModel:
    """Return the configured embedding model, falling back to the offline stub."""
    name = spark.conf.get(EMBEDDING_MODEL_SETTING, None)
    return resolve_name(name) if name else HASHING_MODEL


def get_chat_model(spark: SparkSession) -> ChatModel:
    """Return the configured chat model, falling back to the offline stub."""
    return resolve_name(get_chat_model_name(spark))


def get_chat_model_name(spark: SparkSession) -> str:
    default_name = f"{quote_best_match.__module__}:{quote_best_match.__name__}"
    return spark.conf.get(CHAT_MODEL_SETTING, None) or default_name
