"""DuckDB reference queries for the employee jobs."""

EMPLOYEE_WORK_ADDRESSES = """
SELECT employee_id, employee_name, city, state_code
FROM employees LEFT JOIN departments USING (department_id)
"""

SECOND_HIGHEST_SALARY = """
SELECT max(salary) AS second_highest_salary FROM employees
WHERE salary < (SELECT max(salary) FROM employees)
"""

NTH_HIGHEST_SALARY_FUNCTION = """
SELECT n, salary
FROM (SELECT unnest([-1, 0, 1, 2, 3, 10, 100, 1000, 50000, 1000000000]) AS n)
LEFT JOIN (
    SELECT DISTINCT salary, dense_rank() OVER (ORDER BY salary DESC) AS place
    FROM employees WHERE salary IS NOT NULL
) ON place = n
"""

EMPLOYEES_ABOVE_MANAGER = """
SELECT employee_id, employee_name FROM employees e
WHERE salary > (SELECT m.salary FROM employees m WHERE m.employee_id = e.manager_id)
"""

DEPARTMENT_TOP_EARNERS = """
SELECT employee_id, department_id, department_name, employee_name, salary
FROM employees JOIN departments USING (department_id)
QUALIFY salary = max(salary) OVER (PARTITION BY department_id)
"""

DEPARTMENT_PAY_SUMMARY = """
WITH staff AS (
    SELECT e.*, e.salary > m.salary AS above_manager,
           max(e.salary) OVER (PARTITION BY e.department_id) AS highest
    FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
)
SELECT department_id, department_name, count(employee_id) AS staff_count,
       quantile_cont(salary::DOUBLE, 0.5) AS median_salary, max(salary) AS top_salary,
       max(salary) FILTER (salary < highest) AS second_salary,
       count(*) FILTER (above_manager) AS above_manager_count
FROM departments LEFT JOIN staff USING (department_id) GROUP BY 1, 2
"""

REPORTING_LINE_TOTALS = """
WITH RECURSIVE lines AS (
    SELECT employee_id, employee_id AS root_id, 0::BIGINT AS depth,
           coalesce(salary, 0)::BIGINT AS path_salary
    FROM employees e
    WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
    UNION ALL
    SELECT e.employee_id, root_id, depth + 1, path_salary + coalesce(salary, 0)
    FROM lines JOIN employees e ON e.manager_id = lines.employee_id
)
SELECT e.employee_id, root_id, depth, path_salary,
       NOT EXISTS (SELECT 1 FROM employees r WHERE r.manager_id = e.employee_id) AS is_leaf
FROM employees e LEFT JOIN lines USING (employee_id)
"""

MANAGER_CYCLE_DETECTION = f"""
SELECT employee_id, root_id IS NULL AS reaches_cycle FROM ({REPORTING_LINE_TOTALS})
"""

SALARY_PATH_TARGET = f"""
SELECT root_id, count(*) AS leaf_count, min(path_salary) AS min_total,
       max(path_salary) AS max_total, bool_or(path_salary = 150000) AS has_target
FROM ({REPORTING_LINE_TOTALS}) WHERE is_leaf AND root_id IS NOT NULL GROUP BY root_id
"""
