"""Small hand-made raw tables with the kinds of dirt the cleaning rules handle."""

from domus.schema import RAW_SCHEMA

# Ten invented raw rows; an empty field is NULL.
GOLDEN_CSV = """\
1,apt,France,Paris,centre,50,2,1,3,1990,140000,2019-01-16,good,gas,yes,c,2026-07-01 00:00:00
1,Apartment,France,Paris,City Centre,50,2.0,1,3,1990,150000 EUR,2019-01-16,good,gas,YES,c,2026-07-02 00:00:00
2, Villa ,Spain,Madrid,SUBURBS,1000,7,3,0,1800,5000000,06/02/2020,new,ELECTRIC,1,A,2026-07-01 00:00:00
2, Villa ,Spain,Madrid,SUBURBS,1000,7,3,0,1800,5000000,06/02/2020,new,ELECTRIC,1,A,2026-07-01 00:00:00
3,studio,,Madrid,,15,1,1,-1,2026,5000,06.02.2020,,heat-pump,0,b,2026-07-01 00:00:00
4,Loft,France,Lyon,old town,14.9,,two,,1799,4999,03-04-2021,old,,maybe,,2026-07-01 00:00:00
5,,Spain,,historic,120,2.5,2,1,2027,-240000,31/02/2020,good,electric,N,C,2026-07-01 00:00:00
6,house,Italy,Rome,suburb,,4,2,2,2001,1.200.000,,renovated, GAS ,,a,2026-07-01 00:00:00
,house,Italy,Rome,suburb,80,3,1,1,2000,90000,2020-01-01,good,gas,no,D,2026-07-01 00:00:00
abc,house,Italy,Rome,suburb,80,3,1,1,2000,90000,2020-01-01,good,gas,no,D,2026-07-01 00:00:00
"""


def golden_rows():
    rows = []
    for line in GOLDEN_CSV.splitlines():
        fields = line.split(",")
        rows.append(tuple(f if f != "" else None for f in fields))
    return rows


def golden_raw(spark):
    return spark.createDataFrame(golden_rows(), RAW_SCHEMA)
