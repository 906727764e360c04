"""Small inputs that tests build by hand: landed CSV files and layer rows."""

from __future__ import annotations

from datetime import datetime, timezone

from freshlayer.spec import LANDED_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def landed(spark, files: dict[str, bytes | str], mtime: datetime = T0):
    """A landed-files frame (``path, modification_time, length, content``)."""
    rows = []
    for path, content in files.items():
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((path, mtime, len(data), bytearray(data)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


# The delivery files of a worked example: a backfill and two weekly runs.
# All rows are made up for the test.
HISTORY_CSV = (
    "chrom,pos,id,ref,alt,qual,filter,info,format,muestra,valor,origen,fecha_copia,resultado\n"
    "chr1,100,rs1,A,G,50.5,PASS,DP=10,GT,S1,0/1,lab_a,2024-01-01 05:00:00,POS\n"
    "chr1,100,rs1,A,G,60,PASS,DP=12,GT,S1,1/1,lab_a,2024-01-08 05:00:00,POS\n"
    "chr2,200,rs2,C,T,,LowQual,DP=3,GT,S1,0/0,lab_a,2024-01-01 05:00:00,NEG\n"
    "chr3,300,rs3,G,A,99,PASS,DP=40,GT,S2,0/1,lab_b,2024-01-08 05:00:00,POS\n"
)

BATCH_1_CSV = (
    "CHROM,POS,ID,REF,ALT,QUAL,FILTER,INFO,FORMAT,MUESTRA,VALOR,ORIGEN,RESULTADO\n"
    'chr1,101,rs1,A,G,70,PASS,"DP=15,AF=0.5",GT,S1,0/1,lab_c,POS\n'
    "chr2,200,rs2,C,T,30,PASS,DP=9,GT,S1,0/1,lab_c,POS\n"
    "chrX,9,rs4,T,C,12,PASS,DP=7,GT,S3,1/1,lab_c,NEG\n"
    "chrX,10,rs4,T,C,NA,PASS,DP=7,GT,S3,1/1,lab_c,NEG\n"
)

BATCH_2_CSV = (
    "resultado,muestra,id,chrom,pos,ref,alt,qual,filter,info,format,valor,origen\n"
    'POS,S2,rs3,chr3,300,G,A,,PASS,"note=""redo""",GT,0/1,lab_d\n'
    "POS,S1,rs5,chr5,500,A,T,1e2,PASS,DP=20,GT,0/1,lab_d\n"
)

HEADER = "chrom,pos,id,ref,alt,qual,filter,info,format,muestra,valor,origen,resultado\n"


def delivery(*rows: str, header: str = HEADER) -> str:
    return header + "".join(r + "\n" for r in rows)


def row(id="rs9", muestra="S9", resultado="POS", pos="900", qual="10", chrom="chr9") -> str:
    """One made-up source record in the standard column order."""
    return f"{chrom},{pos},{id},A,G,{qual},PASS,DP=1,GT,{muestra},0/1,lab_t,{resultado}"
