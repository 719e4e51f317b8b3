"""Fixed schemas of the offer and error tables and of the stores that hold them."""

from __future__ import annotations

from pyspark.sql import types as T

OFFER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("time1", T.StringType()),
    T.StructField("time2", T.StringType()),
    T.StructField("time3", T.StringType()),
    T.StructField("flight_type", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("search_date", T.DateType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("route", T.StringType()),
    T.StructField("advance_days", T.LongType()),
    T.StructField("price_rank", T.LongType()),
])
OFFER_COLUMNS = tuple(f.name for f in OFFER_SCHEMA.fields)

ERROR_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("in_both", T.StringType()),
])
ERROR_COLUMNS = tuple(f.name for f in ERROR_SCHEMA.fields)

RUN_ID = T.StructField("run_id", T.StringType())

# History and snapshot tables: the run id first, then the row columns.
OFFER_HISTORY_SCHEMA = T.StructType([RUN_ID, *OFFER_SCHEMA.fields])
ERROR_HISTORY_SCHEMA = T.StructType([RUN_ID, *ERROR_SCHEMA.fields])
OFFER_HISTORY_COLUMNS = tuple(f.name for f in OFFER_HISTORY_SCHEMA.fields)
ERROR_HISTORY_COLUMNS = tuple(f.name for f in ERROR_HISTORY_SCHEMA.fields)

SIGNATURE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("signature", T.StringType()),
])

SEEN_IDS_SCHEMA = T.StructType([T.StructField("file_id", T.StringType())])

# Original column names of the exported workbook and Parquet files.
OFFER_EXPORT_NAMES = {
    "file_name": "Nome do Arquivo", "airline": "Companhia Aérea", "time1": "Horário1",
    "time2": "Horário2", "time3": "Horário3", "flight_type": "Tipo de Voo",
    "flight_date": "Data do Voo", "search_date": "Data/Hora da Busca",
    "vendor": "Agência/Companhia", "price": "Preço", "route": "TRECHO",
    "advance_days": "ADVP", "price_rank": "Ranking",
}
ERROR_EXPORT_NAMES = {
    "file_name": "Nome do Arquivo", "error_code": "Erro", "context": "Trecho",
    "page": "Pagina", "in_both": "EM_AMBAS",
}
