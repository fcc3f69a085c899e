"""Value lists used to generate the synthetic tables."""

# ERP reference values.
VENDOR_CATEGORIES = (
    "Raw Materials",
    "IT Services",
    "Logistics",
    "Professional Services",
    "Facilities",
)
ROLES = ("Buyer", "AP Clerk", "GL Accountant", "Controller", "Approver")
DEPARTMENTS = (
    "Procurement",
    "Accounts Payable",
    "General Ledger",
    "Finance Controlling",
)
ACCOUNTS = (
    "Revenue",
    "COGS",
    "Accrued Liabilities",
    "Prepaid Expenses",
    "Accounts Payable",
    "Accounts Receivable",
    "Payroll Expense",
    "Other Income",
)

# Name suffix that makes a high-risk vendor look like a shell company.
SHELL_SUFFIX = "Trading LLC"

# Components of synthetic names and text, chosen not to resemble real firms, people or countries.
SYLLABLES = "bar cen dov eth fal gim hux ith jor kav lun mep nax orv pil quo rud sev tol".split()
INDUSTRIES = (
    "Castings Couriers Electrics Fabrics Joinery Networks Packaging Surfaces".split()
)
LEGAL_FORMS = ("Inc.", "LLC", "Ltd", "Group", "and Partners")
COUNTRY_ENDINGS = ("ia", "land", "ora", "mark")
POSTING_VERBS = "Accrue Adjust Allocate Clear Defer Reclassify Record Reverse".split()
POSTING_SUBJECTS = "freight interest licences rebates rent repairs travel wages".split()
COST_CENTRES = ("head office", "east depot", "west depot", "field sales", "test lab")
