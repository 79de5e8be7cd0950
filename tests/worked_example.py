"""Sample test data: 18 invoices, 6 tiers, and the 45 expected report rows."""

from decimal import Decimal

INVOICE_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
REPORT_HEADER = (
    "legal_entity,counter_party,tier,max(rating by counterparty),"
    "sum(value where status=ARAP),sum(value where status=ACCR)"
)

# Sample invoices, in INVOICE_HEADER column order.
INVOICE_LINES = """
    1,L1,C1,1,ARAP,10     2,L2,C2,2,ARAP,20      3,L3,C3,4,ACCR,30
    4,L1,C4,6,ARAP,40     5,L2,C5,4,ACCR,50      6,L3,C6,6,ACCR,60
    7,L1,C1,2,ARAP,10     8,L2,C2,3,ACCR,40      9,L3,C3,3,ACCR,80
    10,L1,C4,5,ACCR,100   11,L2,C5,6,ARAP,1000   12,L3,C6,4,ARAP,80
    13,L1,C1,3,ARAP,20    14,L2,C3,2,ACCR,52     15,L3,C3,4,ACCR,35
    16,L1,C3,6,ARAP,5     17,L2,C5,3,ACCR,65     18,L3,C6,5,ARAP,65
""".split()

# Expected report rows, in REPORT_HEADER column order, with one block per grouping set.
REPORT_LINES = """
    L1,C1,1,3,40,0  L1,C3,3,6,5,0  L1,C4,4,6,40,100  L2,C2,2,3,20,40
    L2,C3,3,2,0,52  L2,C5,5,6,1000,115  L3,C3,3,4,0,145  L3,C6,6,6,145,60

    L1,C1,Total,3,40,0  L1,C3,Total,6,5,0  L1,C4,Total,6,40,100  L2,C2,Total,3,20,40
    L2,C3,Total,2,0,52  L2,C5,Total,6,1000,115  L3,C3,Total,4,0,145  L3,C6,Total,6,145,60

    L1,Total,1,3,40,0  L1,Total,3,6,5,0  L1,Total,4,6,40,100  L2,Total,2,3,20,40
    L2,Total,3,2,0,52  L2,Total,5,6,1000,115  L3,Total,3,4,0,145  L3,Total,6,6,145,60

    L1,Total,Total,6,85,100  L2,Total,Total,6,1020,207  L3,Total,Total,6,145,205

    Total,C1,1,3,40,0  Total,C2,2,3,20,40  Total,C3,3,6,5,197
    Total,C4,4,6,40,100  Total,C5,5,6,1000,115  Total,C6,6,6,145,60

    Total,C1,Total,3,40,0  Total,C2,Total,3,20,40  Total,C3,Total,6,5,197
    Total,C4,Total,6,40,100  Total,C5,Total,6,1000,115  Total,C6,Total,6,145,60

    Total,Total,1,3,40,0  Total,Total,2,3,20,40  Total,Total,3,6,5,197
    Total,Total,4,6,40,100  Total,Total,5,6,1000,115  Total,Total,6,6,145,60
""".split()

TIER_ROWS = [(f"C{tier}", str(tier)) for tier in range(1, 7)]

INVOICE_ROWS = [
    (int(invoice_id), entity, party, int(rating), status, Decimal(value))
    for invoice_id, entity, party, rating, status, value in (
        line.split(",") for line in INVOICE_LINES
    )
]

REPORT_ROWS = [
    (*dimensions, int(rating), Decimal(arap), Decimal(accr))
    for *dimensions, rating, arap, accr in (line.split(",") for line in REPORT_LINES)
]

INVOICE_CSV = "\r\n".join([INVOICE_HEADER, *INVOICE_LINES]) + "\r\n"
TIER_CSV = "\r".join(["counter_party,tier", *map(",".join, TIER_ROWS)]) + "\r\n"
REPORT_CSV_LINES = ["{},{},{},{},{:.2f},{:.2f}".format(*row) for row in REPORT_ROWS]
