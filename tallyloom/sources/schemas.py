"""Schemas of the source extracts."""

SCHEMAS = {
    "ledger_lines": """
        line_id bigint, export_year int, post_date date, subsidiary string, counterparty string,
        department_path string, department_leaf string, account_label string,
        account_type string, amount decimal(18,2), loaded_at timestamp_ntz
    """,
    "account_map": """
        account_number string, account_name string, account_type string, department string,
        functional_line string, account_rollup string
    """,
    "budget_sheet": """
        account_number string, account_name string, account_type string, subsidiary string,
        department string,
        m_2024_07 decimal(18,2), m_2024_08 decimal(18,2), m_2024_09 decimal(18,2),
        m_2024_10 decimal(18,2), m_2024_11 decimal(18,2), m_2024_12 decimal(18,2),
        m_2025_01 decimal(18,2), m_2025_02 decimal(18,2), m_2025_03 decimal(18,2),
        m_2025_04 decimal(18,2), m_2025_05 decimal(18,2), m_2025_06 decimal(18,2)
    """,
    "plan_figures": """
        sheet string, period_date date, metric string, account_id string, arr_type string,
        product_group string, product_type string, amount decimal(18,2)
    """,
    "opportunities": """
        opportunity_id string, opportunity_full_id string, opportunity_name string,
        record_type_name string, order_type string, stage string, close_date date,
        created_at timestamp_ntz, is_closed string, age_days double, age_over_1_year string,
        opportunity_score double, deal_grade string, strategic_win_desk string,
        primary_lost_reason string, secondary_lost_reason string, win_loss_notes string,
        lead_source string, opportunity_currency string, owner_name string, sales_region string,
        renewal_play string, renewal_uplift_pct double, renewal_term_months double,
        subscription_term double, quote_beds double, total_service_hours double,
        total_amount decimal(18,2), total_revenues decimal(18,2),
        total_software_net decimal(18,2), total_services_net decimal(18,2),
        current_arr decimal(18,2), full_ramp_value decimal(18,2),
        account_id string, account_name string, account_short_name string,
        account_is_test string, account_type string, account_customer_type string,
        account_license_type string, account_contract_category string,
        account_housing_system string, account_lead_source string, account_owner_name string,
        account_listing_service string, account_partner string, account_partner_tier string,
        account_acquisition_status string, account_acquisition_arr decimal(18,2),
        account_total_arr decimal(18,2), account_beds double, account_beds_range string,
        account_licensed_products bigint, account_health_score double,
        account_created_at timestamp_ntz, account_initial_license_date date,
        account_license_renewal_date date, account_zip string, account_city string,
        account_state string, account_country string
    """,
    "opportunity_lines": """
        line_item_id string, opportunity_id string, opportunity_close_date date,
        is_deleted string, product_id string, product_code string, product_name string,
        product_family string, solution_family string, product_solution string,
        group_and_family string, product_section string, product_lead_source string,
        quote_group string, quote_line string, quote_line_discount double,
        subscription_license string, subscription_type string, list_price decimal(18,2),
        sales_price decimal(18,2), total_price decimal(18,2), total_price_net decimal(18,2)
    """,
    "account_cases": """
        case_number string, account_id string, closed_type string, case_type string,
        contract_end_date date, cancellation_arr decimal(18,2)
    """,
    "timesheets": """
        timesheet_id string, work_item_id string, project_id string, external_id string,
        created_by_id string, approved_by_id string, reported_by_id string,
        created_on timestamp_ntz, duration_unit string, regular_hours string,
        comment_text string, billing_rate_currency string, duration_value double,
        billing_rate_value double, cost_value double, price_value double, charged string,
        loaded_at timestamp_ntz
    """,
    "work_items": """
        work_item_id string, item_kind string, item_name string, project_id string,
        manager_id string, created_on timestamp_ntz, billable string, actual_cost_value double,
        actual_cost_currency string, conversion_type_id string, phase_id string,
        track_status_id string, utilization_category_id string,
        resource_utilization_category_id string, parent_project_id string,
        project_type_id string, project_size_id string, state_id string,
        start_at timestamp_ntz, due_at timestamp_ntz, service_hours double,
        remaining_hours double, services_net_value double, services_net_currency string,
        hourly_rate_value double, hourly_rate_currency string, sysid string,
        customer_links array<struct<link_id: string, customer_id: string>>
    """,
    "service_directory": """
        entry_id string, entry_kind string, display_name string, region_id string,
        subsidiary string, state_id string, account_status_id string, tier_id string,
        owner_id string, go_live_date date, currency_symbol string, conversion_rate double
    """,
    "job_postings": """
        job_id bigint, department string, office string, job_status string, is_template string,
        employment_type string, executive_leader string, reason_for_hire string,
        job_created_at timestamp_ntz, job_opened_at timestamp_ntz, job_closed_at timestamp_ntz,
        job_updated_at timestamp_ntz,
        openings array<struct<
            opening_id: bigint, status: string, opened_at: timestamp_ntz, closed_at: timestamp_ntz
        >>,
        entities array<string>,
        recruiters array<struct<name: string, responsible: string>>,
        stages array<struct<stage_id: string, name: string, active: string>>
    """,
    "applications": """
        application_id bigint, candidate_id bigint, job_id bigint, job_name string,
        source_id string, source_name string, is_prospect string, applicant_location string,
        credited_to_name string, application_status string, desired_salary string,
        rejection_reason_name string, rejection_reason_type string, current_stage_id string,
        current_stage_name string, applied_at timestamp_ntz, rejected_at timestamp_ntz,
        last_activity_at timestamp_ntz,
        offers array<struct<
            offer_id: bigint, version: bigint, status: string, created_at: timestamp_ntz,
            updated_at: timestamp_ntz, sent_at: timestamp_ntz, resolved_at: timestamp_ntz,
            starts_at: timestamp_ntz
        >>
    """,
    "receivable_entries": """
        entry_id bigint, entry_type string, account_id string, subsidiary string, entry_date date,
        due_date date, terms_days int, amount decimal(18,2), applies_to_id bigint,
        opportunity_id string, loaded_at timestamp_ntz
    """,
}

# Groups of tables that are read together, in the argument order of the transformations.
LEDGER_TABLES = ("ledger_lines", "account_map")
DEAL_TABLES = ("opportunities", "opportunity_lines")
SALES_TABLES = (*DEAL_TABLES, "account_cases")
SERVICES_TABLES = ("timesheets", "work_items", "service_directory")
HIRING_TABLES = ("applications", "job_postings")
