"""Web shop jobs: constraint-checked loads, deletes and sales reports."""
