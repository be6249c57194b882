"""Schema definitions for the raw sources."""

GEOMETRY_TYPE = "array<array<array<struct<lon: double, lat: double>>>>"
NETWORK_LAYERS_TYPE = "array<struct<activation: string, weights: array<array<double>>, bias: array<double>>>"

Schema = dict[str, str]

SCHEMAS: dict[str, Schema] = {
    "commune_demand": {
        "barra_id": "bigint",
        "valid_time": "timestamp_ntz",
        "comuna": "string",
        "demanda_mwh": "double",
    },
    "system_demand": {
        "fecha_hora": "timestamp_ntz",
        "demanda_neta_mwh": "double",
        "gen_erv_mwh": "double",
    },
    "weather_grid": {
        "valid_time": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "t2m": "double",
    },
    "tariff_billing": {
        "anio": "int",
        "mes": "int",
        "region": "string",
        "comuna": "string",
        "tipo_clientes": "string",
        "energia_kwh": "double",
    },
    "contract_sales": {
        "anio": "int",
        "nro_mes": "int",
        "razon_social_cliente": "string",
        "region": "string",
        "comuna": "string",
        "sector_economico": "string",
        "subsector_economico": "string",
        "retiro_energia_mwh": "string",
    },
    "energy_balance": {
        "anio": "int",
        "region_code": "string",
        "sector": "string",
        "valor": "double",
    },
    "school_registry": {
        "rbd": "bigint",
        "agno": "string",
        "nom_rbd": "string",
        "cod_com_rbd": "bigint",
        "nom_com_rbd": "string",
        "cod_depe2": "int",
        "estado_estab": "int",
        "mat_total": "int",
    },
    "region_layer": {
        "cod_region": "bigint",
        "region": "string",
        "region_code": "string",
        "interconectada": "boolean",
        "geometry": GEOMETRY_TYPE,
    },
    "commune_layer": {
        "cod_comuna": "bigint",
        "comuna": "string",
        "region": "string",
        "geometry": GEOMETRY_TYPE,
    },
    "urban_layer": {
        "urbano_id": "bigint",
        "comuna": "string",
        "region": "string",
        "geometry": GEOMETRY_TYPE,
    },
    "public_holidays": {"fecha": "date", "region_code": "string", "nombre": "string"},
    "ledger_corrections": {
        "commune": "string",
        "action": "string",
        "sector": "string",
        "first_month": "date",
        "last_month": "date",
        "months_back": "int",
        "region": "string",
    },
    "shape_model": {
        "model_name": "string",
        "features": "array<string>",
        "temp_min": "array<double>",
        "temp_max": "array<double>",
        "layers": NETWORK_LAYERS_TYPE,
    },
}

# These sources use a decimal comma, so their CSV files are semicolon-delimited.
_SEMICOLON_SOURCES = ("tariff_billing", "contract_sales", "school_registry")


def get_csv_separator(source: str) -> str:
    """Return the CSV field separator for a source."""
    return ";" if source in _SEMICOLON_SOURCES else ","


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
