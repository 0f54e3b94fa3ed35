"""Client cash jobs: dollar valuation and interest accrual."""
