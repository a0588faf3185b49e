, charges AS (
    SELECT branch_name, month, year,
           coalesce(sum(Durasi_Rawat * infusion_cost) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS infusion,
           coalesce(sum(Durasi_Rawat * room_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS room,
           coalesce(sum(Durasi_Rawat * food_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS food,
           coalesce(sum(Durasi_Rawat * doctor_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS doctor,
           coalesce(sum(surgery_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS surgery,
           coalesce(sum(lab_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS lab,
           coalesce(sum(drug_price * drug_qty) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS drug,
           coalesce(sum(admin_price) FILTER (WHERE revenue IS NOT NULL), 0)::DECIMAL(38,2) AS admin
    FROM kpi_input GROUP BY branch_name, month, year
)
UNPIVOT charges ON infusion, room, food, doctor, surgery, lab, drug, admin INTO NAME charge VALUE amount
