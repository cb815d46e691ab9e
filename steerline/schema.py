"""The position record that every feed delivers."""

# The fields of a record, in the feed's order, with the types they are read as.
POSITION_TYPES = {
    "codigo": "string",
    "latitude": "double",
    "id_migracao_trajeto": "double",
    "linha": "string",
    "longitude": "double",
    "sentido": "string",
    "velocidade": "double",
    "trajeto": "string",
    "datahora": "bigint",
}
POSITION_FIELDS = tuple(POSITION_TYPES)
POSITION_DDL = ", ".join(f"{name} {kind}" for name, kind in POSITION_TYPES.items())

# The fields that the map needs, in the order of a result file.
MAP_FIELDS = (
    "codigo",
    "linha",
    "latitude",
    "longitude",
    "sentido",
    "velocidade",
    "trajeto",
)

# The key of a snapshot document that holds its records, and the key of its error text.
RECORDS_KEY = "veiculos"
MESSAGE_KEY = "Message"

OUTBOUND, INBOUND = "ida", "volta"

# The line that a feed shows until somebody picks another.
DEFAULT_LINE = "BRTLAGO"

# No bus goes faster; a greater speed comes from a faulty unit or a misplaced fix.
MAX_SPEED_KMH = 150
