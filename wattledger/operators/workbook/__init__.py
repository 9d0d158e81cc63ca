"""Parse exported workbook cells into raw records, processing all workbooks in one batch."""
