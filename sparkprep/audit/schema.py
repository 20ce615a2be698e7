"""Input schemas and business rule constants for the audit."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sparkprep.functions.documents import string_struct

# Actor and subject columns. Together with the date, these identify a lookup.
LOOKUP_PARTY_COLUMNS = ("actor", "actor_name", "subject_name", "subject_id")

LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        *string_struct(
            [*LOOKUP_PARTY_COLUMNS, "date_text", "time_text", "note", "file_name"]
        ),
        StructField("loaded_at", TimestampNTZType()),
        StructField("loaded_by", StringType()),
        StructField("flag", IntegerType()),
    ]
)
LOG_COLUMNS = tuple(LOG_SCHEMA.names)

# Sheet name of the staff workbook and its header-to-column mapping, in sheet order.
ROSTER_SHEET = "INDEX"
ROSTER_HEADERS = {
    "Nome": "full_name",
    "LoginAD": "login",
    "CPF": "tax_id",
    "Matricula": "employee_no",
    "Email": "email",
    "Status FA": "hr_status",
    "Status IGI": "access_status",
    "Data de Admissão": "hired_on",
    "Data de Desligamento": "left_on",
    "Cargo": "title",
    "Departamento": "department",
    "Empresa": "company",
    "Gestor(a)": "manager",
    "Gestor(a) E-mail": "manager_email",
    "Gestor Status": "manager_status",
}
ROSTER_COLUMNS = tuple(ROSTER_HEADERS.values())

# Legacy workbooks store active and terminated staff on separate sheets.
SPLIT_ROSTER_SHEETS = ("Ativos", "DesligadosConsolidado")

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        *string_struct(ROSTER_COLUMNS),
    ]
)

# Senior job title prefixes, the HR status of active staff, and the access status of terminated staff.
SENIOR_PREFIXES = ("DIR", "MEMBRO", "PRES")
ACTIVE = "ATIVO"
TERMINATED = "DESLIGADO COMPLETAMENTE"
